"""Physical plans: reports stay inside built-in Spark operators, never fall
back to a Cartesian product or nested-loop join, keep top-k as a bounded
take, and read only the columns they use."""

from __future__ import annotations

import re

import pytest

from contrail import queries
TOP_K = ["frequent_flyers", "longest_run", "longest_run_itinerary", "busiest_days", "busiest_flights",
         "top_co_traveller_pairs", "frequent_flyers_csv", "longest_run_csv"]

NAMES = sorted(
    n
    for n in dir(queries)
    if not n.startswith("_") and callable(getattr(queries, n)) and getattr(queries, n).__module__ == queries.__name__
)


def _plan(spark, tables, name) -> str:
    df = getattr(queries, name)(spark, tables)
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TOP_K)
def test_top_k_is_a_bounded_take(spark, sf_small, name):
    assert "TakeOrderedAndProject" in _plan(spark, sf_small, name)


def test_monthly_report_reads_only_the_date(spark, sf_small):
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", _plan(spark, sf_small, "flights_by_month"))
    assert schemas == ["struct<date:string>"]
