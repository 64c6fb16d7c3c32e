"""Loading, concurrency and reporting helpers shared by the batch jobs."""

import logging
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.applications import distinct_cutoffs, normalize
from riskweave.operators.dictionaries import token_norms
from riskweave.operators.events import explode_histories
from riskweave.operators.links import rank_history_links, link_edges
from riskweave.operators.reasons import STANDARD_TEMPLATES, Explainer, ReasonTemplates
from riskweave.operators.scoring import TokenModel
from riskweave.operators.signatures import (
    STANDARD_RULES,
    SignatureRules,
    history_boundary_events,
    look_up_signature,
)
from riskweave.sources.inputs import Inputs
from riskweave.sources.schemas import SIDE_KEYS
from riskweave.sources.tables import Target

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10
PREVIEW_WIDTH = 160


def load_applications(inputs: Inputs) -> DataFrame:
    """Load all application rows as ``id, mobile, apply_dt, cutoff``."""
    return normalize(inputs["applications"])


def load_cutoffs(inputs: Inputs) -> DataFrame:
    """Load the distinct valid ``id, cutoff`` pairs."""
    return distinct_cutoffs(load_applications(inputs))


def load_events(inputs: Inputs, side: str) -> DataFrame:
    """Load the valid events from the ``id`` or ``mobile`` histories."""
    return explode_histories(inputs[f"{side}_histories"], side)


def compute_top_links(inputs: Inputs, lookback_days: int | None = None) -> DataFrame:
    """Return the top-ranked phone links for each application."""
    ranked = rank_history_links(
        load_cutoffs(inputs), inputs["id_histories"], lookback_days=lookback_days
    )
    return ranked.withColumnRenamed("link", "mobile")


def compute_signatures(
    inputs: Inputs, df: DataFrame, side: str, rules: SignatureRules = STANDARD_RULES
) -> DataFrame:
    """Add the ``signature`` of each row's key as of its ``cutoff``, using one side's histories."""
    boundary_events = history_boundary_events(
        inputs[f"{side}_histories"], side, df, rules
    )
    return look_up_signature(df, side, boundary_events, rules)


def build_edges(inputs: Inputs) -> DataFrame:
    """Build the ``id, mobile`` edges of the link graph."""
    return link_edges(load_applications(inputs), compute_top_links(inputs))


def build_model(inputs: Inputs) -> TokenModel:
    """Build the scoring model from the input token vectors and class weights."""
    return TokenModel.load(inputs["token_vectors"], inputs["class_weights"])


def build_explainer(
    inputs: Inputs,
    rank_by: str = "norm",
    templates: ReasonTemplates = STANDARD_TEMPLATES,
) -> Explainer:
    """Build an ``Explainer`` from the input norms and dictionaries."""
    norms = token_norms(inputs["norm_lines"])
    return Explainer(norms, inputs["dictionary_lines"], rank_by, templates)


def run_concurrently[T](
    spark: SparkSession, fn: Callable[[str], T], names: Collection[str]
) -> dict[str, T]:
    """Call ``fn`` for a small set of names, one thread each, to keep all cores busy."""
    with ThreadPoolExecutor(len(names)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(fn), name
            )
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


def run_sides_concurrently[T](
    spark: SparkSession, fn: Callable[[str], T]
) -> dict[str, T]:
    """Call ``fn`` for the ID and mobile sides using ``run_concurrently``."""
    return run_concurrently(spark, fn, SIDE_KEYS)


def preview_lines(df: DataFrame) -> list[str]:
    """Return up to ``PREVIEW_ROWS`` rows as truncated JSON strings."""
    line = F.substring(F.to_json(F.struct("*")), 1, PREVIEW_WIDTH)
    return [row[0] for row in df.select(line).take(PREVIEW_ROWS)]


def report_rejected_rows(
    target: Target, name: str, rejected_df: DataFrame
) -> DataFrame:
    """Save rejected rows and log a warning with a preview if there are any."""
    saved_df = target.save(name, rejected_df)
    if lines := preview_lines(saved_df):
        log.warning(
            "%s holds unusable input:\n%s", target.table(name).name, "\n".join(lines)
        )
    return saved_df
