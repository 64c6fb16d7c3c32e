"""Point-in-time features for loan default models, built from events strictly before each cutoff."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.text import ascii_lower
from riskweave.operators.activity import get_applicant_activity, count_events_by_window
from riskweave.operators.applications import distinct_cutoffs
from riskweave.operators.links import top_mobiles
from riskweave.operators.signatures import (
    COUNT_NAMES,
    debounced_boundary_events,
    digit_columns,
    look_up_signature,
    with_signature,
)
from riskweave.operators.skew import split_join
from riskweave.sources.scratch import materialize

SCORECARD_FEATURES = (*COUNT_NAMES, "no_signature")

_ACTIVITY_AGGREGATES = {
    "events": "sum(total)",
    "recent_events": "sum(mon3)",
    "loan_requests": "sum(total) FILTER (WHERE eventtype = 'loan')",
    "recent_loan_requests": "sum(mon3) FILTER (WHERE eventtype = 'loan')",
    "repayments": "sum(total) FILTER (WHERE eventtype = 'repay')",
    "tenure_days": "max(tenure_days)",
}
_LINK_AGGREGATES = {
    "links": "count(*)",
    "active_links": "count(signature)",
    "shared_links": "count_if(ids > 1)",
    "most_ids_on_a_link": "max(ids)",
    "most_devices_on_a_link": "max(devices)",
}
HISTORY_FEATURES = (*SCORECARD_FEATURES, *_ACTIVITY_AGGREGATES, *_LINK_AGGREGATES)


def with_scorecard_features(df: DataFrame) -> DataFrame:
    """Add the ``SCORECARD_FEATURES`` columns, derived from the ``signature`` column."""
    is_missing = F.col("signature").isNull().cast("int")
    return df.withColumns({**digit_columns(), "no_signature": is_missing})


def with_history_features(
    df: DataFrame, id_events: DataFrame, mobile_events: DataFrame
) -> DataFrame:
    """Add the ``HISTORY_FEATURES`` columns to each ``id, cutoff`` row, as log(1 + count).

    The features cover the ID's own activity and the signatures of its strongest phone links.
    """
    join_keys = ["id", "cutoff"]
    # Links include events at the cutoff itself, so shift it back a microsecond to exclude them.
    epsilon = F.expr("INTERVAL 1 MICROSECOND")
    shifted_df = df.withColumn("cutoff", F.col("cutoff") - epsilon)
    cutoffs = distinct_cutoffs(shifted_df)

    def aggregate_features(
        detail_df: DataFrame, agg_exprs: dict[str, str]
    ) -> DataFrame:
        return detail_df.groupBy(*join_keys).agg(
            *(F.expr(agg_expr).alias(name) for name, agg_expr in agg_exprs.items())
        )

    activity = materialize(get_applicant_activity(cutoffs, id_events))
    counts = count_events_by_window(
        cutoffs, activity.withColumn("eventtype", ascii_lower("eventtype"))
    )
    links = materialize(top_mobiles(cutoffs, id_events))
    link_signatures = with_signature(links, "mobile", mobile_events).withColumns(
        digit_columns()
    )
    features_df = (
        with_scorecard_features(
            look_up_signature(cutoffs, "id", debounced_boundary_events(activity))
        )
        .join(aggregate_features(counts, _ACTIVITY_AGGREGATES), join_keys, "left")
        .join(aggregate_features(link_signatures, _LINK_AGGREGATES), join_keys, "left")
    )
    log_features = {
        name: F.expr(f"log1p(coalesce({name}, 0))") for name in HISTORY_FEATURES
    }
    return (
        split_join(shifted_df, features_df, join_keys, "left")
        .fillna({"no_signature": 1})
        .withColumns({**log_features, "cutoff": F.col("cutoff") + epsilon})
    )
