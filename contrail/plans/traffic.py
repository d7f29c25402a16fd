"""Traffic reports: booking rows per month, day, route and country.

A "booking row" is one row of the booking table: one passenger on one
flight. Repeated rows, unknown passengers and null ids all count unless a
report says otherwise. All reports are single aggregations with partial
(map-side) aggregation, so a hot key never reaches the shuffle as more than
one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.aggregates import row_count
from contrail.functions.dates import month_from_characters, month_from_split, readable_date
from contrail.operators.ranking import top_k

def monthly_counts(bookings: DataFrame, month) -> DataFrame:
    """``(Month, numberOfFlights)`` for a month expression, null a group,
    sorted by Month ascending with null first."""
    return (
        bookings.groupBy(month.alias("Month"))
        .agg(row_count().alias("numberOfFlights"))
        .orderBy(F.col("Month").asc_nulls_first())
    )


def flights_by_month(bookings: DataFrame) -> DataFrame:
    """Booking rows per calendar month, years merged, the month read from
    characters 6-7 of the date text."""
    return monthly_counts(bookings, month_from_characters("date"))


def flights_by_month_split(bookings: DataFrame) -> DataFrame:
    """As ``flights_by_month`` with the month taken as the second
    '-'-separated piece of the date text."""
    return monthly_counts(bookings, month_from_split("date"))


def flights_by_year_month(bookings: DataFrame) -> DataFrame:
    """Booking rows per (year, month) of readable dates; every other row
    falls in one row with null year and month."""
    d = readable_date("date")
    return bookings.groupBy(
        F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month")
    ).agg(row_count().alias("bookings"))


def month_over_month(bookings: DataFrame) -> DataFrame:
    """Monthly totals over the whole calendar span (empty months as 0) with
    the previous month's total and the change in percent."""
    d = readable_date("date")
    monthly = (
        bookings.select(F.trunc(d, "month").alias("m"))
        .where(F.col("m").isNotNull())
        .groupBy("m")
        .agg(row_count().alias("bookings"))
    )
    # The calendar is one row per month between the first and last month: a
    # few hundred rows at most, generated from the two bounds.
    calendar = monthly.agg(F.min("m").alias("lo"), F.max("m").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m")
    )
    full = calendar.join(monthly, "m", "left").select(
        "m", F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings")
    )
    prev = F.lag("bookings").over(Window.orderBy("m"))
    return full.select(
        F.year("m").cast("int").alias("year"),
        F.month("m").cast("int").alias("month"),
        "bookings",
        prev.alias("previous"),
    ).select(
        "year",
        "month",
        "bookings",
        "previous",
        F.when(
            F.col("previous") != 0,
            F.lit(100.0) * (F.col("bookings") - F.col("previous")) / F.col("previous"),
        ).alias("change_pct"),
    )


def route_traffic(bookings: DataFrame) -> DataFrame:
    """Per (from, to) as exact text: rows, distinct flights, distinct passengers."""
    return bookings.groupBy("from", "to").agg(
        row_count().alias("bookings"),
        F.count_distinct("flightId").alias("flights"),
        F.count_distinct("passengerId").alias("passengers"),
    )


def country_traffic(bookings: DataFrame) -> DataFrame:
    """Departures and arrivals per country code (exact text)."""
    codes = bookings.select(
        F.explode(
            F.array(
                F.struct(F.col("from").alias("country"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("to").alias("country"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ).alias("c")
    ).select("c.*")
    return (
        codes.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
    )


def busiest_days(bookings: DataFrame, k: int = 20) -> DataFrame:
    """The k readable flight dates with the most booking rows, ties to the
    earlier day, ranked 1..k."""
    days = (
        bookings.select(readable_date("date").alias("date"))
        .where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(row_count().alias("bookings"))
    )
    return top_k(days, [F.desc("bookings"), F.asc("date")], k, rank="rank").select(
        "date", "bookings", "rank"
    )


def monthly_origin_pivot(bookings: DataFrame) -> DataFrame:
    """Booking rows per departure country for each of the twelve months
    (characters 6-7 of the date text), years merged; zeros filled."""
    month = month_from_characters("date")
    cells = [
        F.count_if(month == m).alias(f"m{m:02d}") for m in range(1, 13)
    ]
    return bookings.where(F.col("from").isNotNull()).groupBy("from").agg(*cells)


def route_month_counts(bookings: DataFrame) -> DataFrame:
    """Booking rows per (from, to, year, month) of readable dates."""
    d = readable_date("date")
    return (
        bookings.select("from", "to", d.alias("d"))
        .where(F.col("d").isNotNull())
        .groupBy("from", "to", F.year("d").cast("int").alias("year"), F.month("d").cast("int").alias("month"))
        .agg(row_count().alias("bookings"))
    )


def bookings_per_passenger_histogram(bookings: DataFrame) -> DataFrame:
    """How many passengers have exactly n booking rows, for each n."""
    per = bookings.where(F.col("passengerId").isNotNull()).groupBy("passengerId").agg(row_count().alias("bookings"))
    return per.groupBy("bookings").agg(row_count().alias("passengers"))


def monthly_active_passengers(bookings: DataFrame) -> DataFrame:
    """Exact distinct passengers and rows per (year, month) of readable dates."""
    d = readable_date("date")
    return (
        bookings.select("passengerId", d.alias("d"))
        .where(F.col("passengerId").isNotNull() & F.col("d").isNotNull())
        .groupBy(F.year("d").cast("int").alias("year"), F.month("d").cast("int").alias("month"))
        .agg(F.count_distinct("passengerId").alias("passengers"), row_count().alias("bookings"))
    )


def _estimated_passengers(log2_registers: int) -> Column:
    """Estimated distinct passengers from a HyperLogLog sketch of fixed size,
    which counts small groups almost exactly; 0 if none has an id."""
    sketch = F.hll_sketch_agg("passengerId", F.lit(log2_registers))
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("passengers_est")


def approx_monthly_active_passengers(bookings: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Estimated distinct passengers per (year, month): one sketch per month
    instead of an exact distinct, so memory per group is fixed."""
    d = readable_date("date")
    return (
        bookings.select("passengerId", d.alias("d"))
        .where(F.col("passengerId").isNotNull() & F.col("d").isNotNull())
        .groupBy(F.year("d").cast("int").alias("year"), F.month("d").cast("int").alias("month"))
        .agg(_estimated_passengers(log2_registers))
    )


def approx_route_passengers(bookings: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Estimated distinct passengers per (from, to), one sketch per route."""
    return bookings.groupBy("from", "to").agg(_estimated_passengers(log2_registers))


def sample_bookings_by_month(bookings: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of booking rows.

    Each row is kept when a seeded hash of its ``seq`` falls below
    ``fraction``: independent per row, the same rows for the same seed and
    input whatever the partitioning, and every month is represented in
    proportion to its rows.
    """
    # 2^53 buckets: the hash's low bits give a uniform value in [0, 1).
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("seq")), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return bookings.where(u < F.lit(fraction)).select("passengerId", "flightId", "from", "to", "date", "seq")
