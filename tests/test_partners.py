"""Test partner contributions against leave-one-out signatures. All events are synthetic."""

import random

import pytest

from riskweave.operators.partners import _select_boundary_events, partner_contributions
from riskweave.plans.common import load_cutoffs
from riskweave.queries.reports_sql import PARTNER_CONTRIBUTIONS
from riskweave.sources.inputs import Inputs
from tests.support import (
    DAY,
    NEW_YEAR,
    assert_matches_sql,
    assert_same_rows,
    event,
    make_df,
    id_events,
    epoch_to_datetime,
    write_inputs,
)


def make_partner_event(
    days_ago: float, partner: str | None, device: str | None = None
) -> dict:
    return event(round(NEW_YEAR - days_ago * DAY), partnercode=partner, deviceid=device)


def test_contributions_match_hand_computed_values(spark):
    histories = {
        "alone": [make_partner_event(1, "sole")],
        "unnamed stays": [
            make_partner_event(1, "beside", "d"),
            make_partner_event(2, None),
            make_partner_event(3, ""),
        ],
        "both saw it": [
            make_partner_event(1, "twin", "d"),
            make_partner_event(2, "other twin", "d"),
        ],
        "capped": [
            *(make_partner_event(n, "nine", f"d{n}") for n in range(1, 10)),
            make_partner_event(1, "tenth", "x"),
        ],
        "out of reach": [
            make_partner_event(0, "late", "d"),
            make_partner_event(721, "early", "d"),
            make_partner_event(720.9, "sole", "d"),
        ],
    }
    cutoff_rows = [(key, epoch_to_datetime(NEW_YEAR)) for key in histories]
    cutoffs_df = make_df(spark, cutoff_rows, "id string, cutoff timestamp_ntz")
    result_df = partner_contributions(
        cutoffs_df, make_df(spark, [*histories.items()] * 2, "id_histories")
    )
    unchanged = [(partner, 1, 0, 0) for partner in ("twin", "other twin", "tenth")]
    assert_same_rows(
        result_df,
        [("sole", 2, 2, 2), ("beside", 1, 1, 0), ("nine", 1, 1, 0), *unchanged],
    )


@pytest.mark.parametrize("task_events", [10**6, 100])
def test_contributions_match_sql_near_digit_cap_with_many_cutoffs(
    spark, tmp_path, task_events
):
    rng = random.Random(task_events)

    def make_history(
        num_events: int, num_devices: int, top_partner_share: float
    ) -> list[dict]:
        def sample_partner() -> str | None:
            return (
                "big"
                if rng.random() < top_partner_share
                else rng.choice([None, *"abcdefghijklmn"])
            )

        ages = (rng.randrange(3_000) for _ in range(num_events))
        return [
            make_partner_event(age, sample_partner(), f"d{rng.randrange(num_devices)}")
            for age in ages
        ]

    specs = [
        (40, 30, 0),
        (60, 10, 0.3),
        (900, 500, 0.96),
        (600, 9, 0.9),
        (400, 11, 0.5),
    ]
    specs += [(5, 2, 1)]
    histories = [(str(n), make_history(*spec)) for n, spec in enumerate(specs * 2)]
    applications = [
        (
            key,
            None,
            str(epoch_to_datetime(NEW_YEAR - days * DAY + rng.choice([-1, 0, 1]))),
        )
        for key, _ in histories
        for days in rng.sample(range(-750, 3_010), 300 if key == "2" else 40)
    ]
    input_dir = write_inputs(
        tmp_path, applications=applications, id_histories=histories
    )
    inputs = Inputs.in_folder(spark, input_dir)
    result_df = partner_contributions(
        load_cutoffs(inputs), inputs["id_histories"], 720, task_events
    )
    assert assert_matches_sql(result_df, PARTNER_CONTRIBUTIONS, input_dir) == 15


def test_boundary_event_count_is_capped_with_many_values_and_partners(spark):
    events = [make_partner_event(n / 100, f"p{n % 500}", f"d{n}") for n in range(3_000)]
    boundary_df = _select_boundary_events(
        id_events(spark, placeholder=events), 721 * DAY - 1
    )
    assert boundary_df.where("kind = 'deviceid'").count() == 2 * 26
