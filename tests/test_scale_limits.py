"""Loops end on convergence, arrays stay bounded and estimates hold for small
groups, whatever the input's shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.operators.graph import connected_components, pagerank, shortest_legs
from contrail.operators.runs import island_runs
from contrail.operators.sketches import minhash_candidates
from contrail.plans.cotravel import busiest_flights
from contrail.plans.flyers import repeat_bookings
from contrail.plans.itineraries import longest_run_by_home, ordered_legs, passenger_trips
from contrail.plans.traffic import approx_route_passengers
from contrail.sources.feed import parse_lines


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(edges, "a", "b")
    assert found.count() == 301
    assert found.select("component").distinct().collect() == [(0,)]


def test_components_read_their_edges_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(node: int) -> int:
        read.add(1)
        return node

    edges = spark.range(50).select(F.udf(counted, "long").asNondeterministic()("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert connected_components(edges, "a", "b").where("component = 0").count() == 51
    assert read.value == 50


def test_every_leg_of_a_long_path_counts(spark):
    edges = spark.range(12).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert shortest_legs(edges, "a", "b").where("origin = 0").agg(F.max("legs")).first()[0] == 12


def test_unfinished_ranks_raise(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 5.0), (3, 4, 1.0)], "a long, b long, w double")
    with pytest.raises(ArithmeticError):
        pagerank(edges, "a", "b", "w", max_rounds=1)


def test_small_groups_are_estimated_within_five_percent(spark):
    rows = spark.range(60_000).select(
        F.col("id").alias("passengerId"), F.floor(F.sqrt("id")).cast("string").alias("from"), F.lit("UK").alias("to")
    )
    exact = rows.groupBy("from").agg(F.count_distinct("passengerId").alias("n"))
    off = approx_route_passengers(rows).join(exact, "from").where(F.abs(F.col("passengers_est") - F.col("n")) > 0.05 * F.col("n"))
    assert off.count() == 0


def test_one_passenger_with_most_rows_and_no_dates(spark, monkeypatch):
    monkeypatch.setattr("contrail.operators.runs.ROWS_PER_STRETCH", 7)
    codes = ["FR", "DE", "UK", "ES", "IT", "PT", "FR", "SE"]
    rows = [(1000, None, None, codes[i % 8], codes[(i + 1) % 8], i) for i in range(200)] + [(5, 1, "2017-01-01", "FR", "UK", 900)]
    table = spark.createDataFrame(rows, 'passengerId long, flightId long, date string, `from` string, `to` string, seq long')
    # Between two stays at home: Spain, Italy, Portugal, France, Sweden, Germany.
    assert {r["passengerId"]: r["longestRun"] for r in island_runs(table).collect()} == {1000: 6, 5: 1}


def test_feed_lines_are_not_shuffled_for_their_headers(spark):
    lines = spark.range(5000).select(
        F.concat(F.lit("inbound/2018-01-01/flightData-"), F.col("id") % 3, F.lit(".csv")).alias("file"),
        (F.floor(F.col("id") / 3) + 1).alias("line_no"),
        F.current_timestamp().alias("received_at"),
        F.when(F.col("id") < 3, "passengerId,flightId,from,to,date").otherwise("1,2,UK,FR,2018-01-01").alias("line"),
    )
    plan = parse_lines(lines)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(file" not in plan


def test_busy_passengers_have_the_same_trips(spark, monkeypatch):
    codes = ["UK", "FR", "DE", "ES"]
    rows = [(i % 3, i, codes[i % 4], codes[(i + 1 + i % 3) % 4], f"2017-01-{1 + i % 13:02d}", i) for i in range(90)]
    table = spark.createDataFrame(rows, "passengerId long, flightId long, `from` string, `to` string, date string, seq long")

    def results():
        reports = (passenger_trips(table), ordered_legs(table).where("prev_to IS NOT NULL"), longest_run_by_home(table))
        return [sorted(map(tuple, df.collect())) for df in reports]

    by_passenger = results()
    monkeypatch.setattr("contrail.plans.itineraries.MANY_ROWS", 5)
    assert results() == by_passenger
    assert len(by_passenger[1]) == 87


@pytest.mark.parametrize("report", [lambda b: repeat_bookings(b, b.select("passengerId"), 1), busiest_flights])
def test_nearly_distinct_keys_are_counted_in_small_shares(spark, report):
    rows = spark.range(4000).select((F.col("id") % 40).alias("passengerId"), (F.col("id") % 1000).alias("flightId"))
    plan = report(rows)._jdf.queryExecution().executedPlan().toString()
    # Adaptive execution leaves partitions of a given number as they are.
    assert "REPARTITION_BY_NUM" in plan


def test_min_hashes_are_computed_in_compiled_code(spark):
    rows = spark.range(100).select(F.col("id").alias("m"), F.explode(F.sequence(F.lit(0), F.lit(5))).alias("i"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = minhash_candidates(rows, "m", "i")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    steps = [line for line in plan.splitlines() if "HashAggregate(" in line]
    assert steps and all("*(" in line for line in steps)
