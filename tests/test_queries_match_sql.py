"""Test that each query with a DuckDB reference statement returns exactly the same rows."""

from importlib import import_module

import pytest

from riskweave.sources.scratch import materialize
from tests.support import assert_matches_sql, physical_plan, written_plans

AREAS = (
    "histories",
    "links",
    "fingerprints",
    "documents",
    "reports",
    "graphs",
    "streams",
)
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def statements():
    for area in AREAS:
        query_module = import_module(f"riskweave.queries.{area}")
        for name, statement in vars(
            import_module(f"riskweave.queries.{area}_sql")
        ).items():
            if name.isupper() and hasattr(query_module, name.lower()):
                query = getattr(query_module, name.lower())
                yield pytest.param(query, statement, id=f"{area}.{query.__name__}")


@pytest.mark.parametrize("query, statement", list(statements()))
def test_query_matches_reference_sql(spark, odd_dir, query, statement):
    with written_plans() as plans:
        result_df = query(spark, odd_dir)
    assert assert_matches_sql(result_df, statement, odd_dir) > 0
    plans.append(physical_plan(result_df))
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in plans
        if operator in plan
    ]


def test_plan_check_detects_cross_join_in_materialized_dataframe(spark):
    with written_plans() as plans:
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
    assert [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in plans
        if operator in plan
    ]
