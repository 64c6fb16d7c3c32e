from datetime import date, datetime

from riskweave.operators.evaluation import default_vintages
from tests.support import assert_same_rows, make_df


def test_defaults_are_counted_from_calendar_month_of_observation(spark):
    january = datetime(2024, 1, 31, 23, 59, 59)
    march = datetime(2024, 3, 31, 23, 59, 59)
    loans = [
        (january, True, datetime(2024, 2, 1), 0.95),
        (january, True, datetime(2023, 5, 1), 1.0),
        (january, True, datetime(2024, 4, 1), 0.9),
        (january, True, None, 0.9),
        (january, None, january, 0.9),
        (march, True, march, None),
        (march, False, march, 0.0999),
        (datetime(2024, 4, 1), True, march, 0.5),
        (None, True, march, 0.5),
    ]
    outcomes = make_df(
        spark, [(n, "A", *loan[:3]) for n, loan in enumerate(loans)], "loan_outcomes"
    )
    risk_scores = [(n, loan[3]) for n, loan in enumerate(loans) if loan[3] is not None]
    scored = make_df(spark, risk_scores, "doc_id long, risk double")
    assert_same_rows(
        default_vintages(outcomes, scored, date(2024, 3, 15)),
        [
            ("2024-01", 9, 0, 5, 1, 0.2),
            ("2024-01", 9, 1, 5, 2, 0.4),
            ("2024-01", 9, 2, 5, 2, 0.4),
            ("2024-03", None, 0, 1, 1, 1.0),
            ("2024-03", 0, 0, 1, 0, 0.0),
        ],
    )
