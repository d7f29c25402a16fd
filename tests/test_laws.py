"""Properties the reports promise, checked over a whole table folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail import queries
from contrail.plans import feed, traffic
from contrail.sources import feed as fd
from contrail.sources.tables import read_bookings, read_feed_lines, read_passengers


def test_monthly_counts_sum_to_the_rows(spark, sf_medium):
    rows = read_bookings(spark, sf_medium).count()
    for name in ("flights_by_month", "flights_by_month_split", "flights_by_year_month"):
        df = getattr(queries, name)(spark, sf_medium)
        total = df.agg(F.sum(df.columns[-1])).first()[0]
        assert total == rows, name


def test_manifest_sizes_sum_to_distinct_memberships(spark, sf_medium):
    b = read_bookings(spark, sf_medium)
    members = b.where(F.col("passengerId").isNotNull()).select("flightId", "passengerId").distinct().count()
    dist = queries.manifest_size_distribution(spark, sf_medium)
    assert dist.agg(F.sum(F.col("passengers") * F.col("flights"))).first()[0] == members
    pairs = queries.co_travel_edges(spark, sf_medium).count()
    assert dist.agg(F.sum("pair_rows")).first()[0] == pairs


def test_pair_reports_agree(spark, sf_medium):
    together = {(r[0], r[1]): r[2] for r in queries.flights_together(spark, sf_medium).collect()}
    flown = {(r[0], r[1]): r[2] for r in queries.flown_together(spark, sf_medium).collect()}
    assert together == flown
    detail = queries.flown_together_detail(spark, sf_medium)
    per_pair = {
        (r[0], r[1]): (r[2], r[3])
        for r in detail.groupBy("passenger1Id", "passenger2Id")
        .agg(F.count(F.lit(1)), F.max("numberOfFlightsTogether"))
        .collect()
    }
    assert {k: v[0] for k, v in per_pair.items()} == together
    assert all(a == b for a, b in per_pair.values())


def test_ingest_and_quarantine_cover_every_booking_line(spark, sf_medium):
    f = read_feed_lines(spark, sf_medium)
    data_lines = fd.parse_lines(f).where(F.col("kind") == fd.FLIGHTS).count()
    loaded = feed.ingest_feed_bookings(f).count()
    rejected = (
        feed.quarantine_bad_feed_rows(f).where(F.col("file").contains(fd.FLIGHT_FILE_MARK)).count()
    )
    assert loaded + rejected == data_lines


def test_upsert_keeps_every_register_row_and_adds_new_ids(spark, sf_medium):
    register = read_passengers(spark, sf_medium)
    f = read_feed_lines(spark, sf_medium)
    merged = feed.passenger_upsert(register, f)
    known = register.where(F.col("passengerId").isNotNull()).select("passengerId").distinct()
    new_ids = feed.newest_corrections(feed.correction_rows(feed.validated_lines(f))).join(known, "passengerId", "left_anti").count()
    assert merged.count() == register.count() + new_ids


def test_month_over_month_fills_missing_months(spark):
    rows = [(1, 1, "UK", "FR", d, i) for i, d in enumerate(["2018-01-05", "2018-01-09", "2018-04-02"])]
    b = spark.createDataFrame(rows, "passengerId bigint, flightId bigint, from string, to string, date string, seq bigint")
    got = [tuple(r) for r in traffic.month_over_month(b).orderBy("year", "month").collect()]
    assert got == [
        (2018, 1, 2, None, None),
        (2018, 2, 0, 2, -100.0),
        (2018, 3, 0, 0, None),
        (2018, 4, 1, 0, None),
    ]
