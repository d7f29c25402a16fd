"""Co-travel reports: manifests, pairs of passengers sharing flights, and
the co-travel graph built from them.

A flight's manifest is the set of distinct non-null passenger ids booked on
it (all rows with a null flight id form one flight). Pairs come from
``contrail.operators.pairs``: from ``expand_pairs``, which makes every pair of a
flight, or from ``frequent_pairs``, which makes those that share several flights.
They are counted after one shuffle by the pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.aggregates import row_count, spread
from contrail.functions.dates import readable_date
from contrail.operators.lineage import written
from contrail.operators.pairs import (
    P1,
    P2,
    both_directions,
    distinct_members,
    expand_pairs,
    frequent_pair_counts,
    frequent_pairs,
)
from contrail.operators.ranking import top_k
from contrail.plans.flyers import registered_ids

def registered_bookings(bookings: DataFrame, passengers: DataFrame) -> DataFrame:
    """Booking rows whose non-null passenger id is in the register (a semi
    join: repeated register rows change nothing)."""
    return bookings.where(F.col("passengerId").isNotNull()).join(
        registered_ids(passengers), "passengerId", "left_semi"
    )


def flight_manifests(bookings: DataFrame) -> DataFrame:
    """Per flight id (null one flight): sorted distinct passenger ids and
    their number."""
    return (
        bookings.groupBy("flightId")
        .agg(F.array_sort(F.collect_set("passengerId")).alias("passengerIds"))
        .select("flightId", "passengerIds", F.size("passengerIds").cast("int").alias("passengers"))
    )


def manifest_sizes(bookings: DataFrame) -> DataFrame:
    """``(flightId, n)``: distinct non-null passengers per flight (null flight
    id one flight; a flight with only null ids has n = 0)."""
    return bookings.groupBy("flightId").agg(F.count_distinct("passengerId").cast("int").alias("n"))


def manifest_size_distribution(bookings: DataFrame) -> DataFrame:
    """How many flights carry exactly n distinct passengers, and the pair
    rows those flights expand to."""
    return (
        manifest_sizes(bookings)
        .groupBy(F.col("n").alias("passengers"))
        .agg(row_count().alias("flights"))
        .withColumn("pair_rows", F.expr("flights * (bigint(passengers) * (passengers - 1) div 2)"))
    )


def approx_manifest_size_quantiles(
    bookings: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of passengers per flight (Greenwald-Khanna
    summaries merged across tasks; rank error at most 1/accuracy)."""
    q = manifest_sizes(bookings).agg(
        F.percentile_approx("n", list(quantiles), accuracy).alias("v")
    )
    return q.select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(x) for x in quantiles]).alias("quantile"), F.col("v").alias("passengers"))
        ).alias("z")
    ).select(F.col("z.quantile").cast("double").alias("quantile"), F.col("z.passengers").cast("double").alias("passengers"))


def busiest_flights(bookings: DataFrame, k: int = 100) -> DataFrame:
    """The k flights with the most distinct passengers (ties by smaller id),
    with their row count, ranked 1..k."""
    known = bookings.select("flightId", "passengerId").where(F.col("flightId").isNotNull())
    per = (
        spread(known, "flightId", "passengerId")
        .groupBy("flightId", "passengerId")
        .agg(row_count().alias("rows"))
        .groupBy("flightId")
        .agg(F.count("passengerId").alias("passengers"), F.sum("rows").alias("rows"))
    )
    return top_k(per, [F.desc("passengers"), F.asc("flightId")], k, rank="rank").select(
        "flightId", "passengers", "rows", "rank"
    )


def co_travel_edges(bookings: DataFrame) -> DataFrame:
    """One row per flight and unordered pair of its distinct passengers,
    registered or not, smaller id first."""
    return expand_pairs(bookings).select("flightId", P1, P2)


def shared_flight_counts(bookings: DataFrame, passengers: DataFrame, name: str, at_least: int = 1) -> DataFrame:
    """Flights shared by each pair of registered passengers that shares ``at_least``."""
    return frequent_pair_counts(registered_bookings(bookings, passengers), name, at_least)


def flights_together(bookings: DataFrame, passengers: DataFrame, more_than: int = 3) -> DataFrame:
    """Pairs of registered passengers booked on more than ``more_than`` of
    the same flights, smaller id first; unsorted."""
    return shared_flight_counts(bookings, passengers, "numberOfFlightsTogether", more_than + 1)


def top_co_traveller_pairs(bookings: DataFrame, passengers: DataFrame, k: int = 100) -> DataFrame:
    """The k pairs of registered passengers sharing the most flights, ties by
    ids, ranked 1..k."""
    counts = written(shared_flight_counts(bookings, passengers, "flights", 2), "pair-counts")
    if counts.limit(k).count() < k:
        # Too few pairs share several flights: those that share one count as well.
        counts = shared_flight_counts(bookings, passengers, "flights")
    return top_k(counts, [F.desc("flights"), F.asc(P1), F.asc(P2)], k, rank="rank").select(
        P1, P2, "flights", "rank"
    )


def companion_summary(bookings: DataFrame, passengers: DataFrame, more_than: int = 3) -> DataFrame:
    """Per passenger in a regular pair: number of regular companions, the
    closest one (most shared flights, ties to the smaller id) and that count."""
    pairs = flights_together(bookings, passengers, more_than)
    both = both_directions(pairs, F.col("numberOfFlightsTogether").alias("shared"))
    return both.groupBy("passengerId").agg(
        row_count().cast("int").alias("companions"),
        F.min(F.struct((-F.col("shared")).alias("neg"), F.col("partnerId").alias("p"))).alias("best"),
    ).select(
        "passengerId",
        "companions",
        F.col("best.p").alias("best_companion"),
        (-F.col("best.neg")).alias("best_shared"),
    )


def co_traveller_counts(bookings: DataFrame) -> DataFrame:
    """Per non-null passenger id: distinct other passengers met on at least
    one flight (its degree in the co-travel graph) and its distinct flights
    (a null flight id counting as one)."""
    members = distinct_members(bookings, "flightId", "passengerId")
    sizes = members.groupBy(F.col("flightId").alias("flight")).agg(row_count().alias("size"))
    met = (
        members.join(sizes, F.col("flightId").eqNullSafe(F.col("flight")))
        .groupBy("passengerId")
        .agg(F.sum(F.col("size") - 1).alias("met"), row_count().alias("flights"))
    )
    # Whoever was met on several flights counts once.
    pairs = frequent_pair_counts(bookings, "shared")
    again = both_directions(pairs, "shared").groupBy("passengerId").agg(F.sum(F.col("shared") - 1).alias("again"))
    return met.join(again, "passengerId", "left").select(
        "passengerId", (F.col("met") - F.coalesce("again", F.lit(0))).alias("co_travellers"), "flights"
    )


def flight_representatives(bookings: DataFrame) -> DataFrame:
    """Per flight id (null one flight): its smallest booking row by (date,
    from, to) in binary text order, nulls smallest."""
    return bookings.groupBy("flightId").agg(
        F.min(F.struct(F.col("date"), F.col("from"), F.col("to"))).alias("rep")
    )


def flown_together(bookings: DataFrame, passengers: DataFrame, more_than: int = 3) -> DataFrame:
    """Pairs of registered passengers sharing more than ``more_than`` flights,
    with the count and the earliest and latest valid date of the flights'
    representative rows.

    Only the representative's parsed date rides along with the pairs.
    """
    dates = flight_representatives(bookings).select(
        F.col("flightId").alias("flight"), readable_date(F.col("rep.date")).alias("d")
    )
    pairs = frequent_pairs(registered_bookings(bookings, passengers), more_than + 1)
    rows = pairs.join(dates, F.col("flightId").eqNullSafe(F.col("flight"))).select(P1, P2, "d")
    return (
        rows.repartition(P1, P2)
        .groupBy(P1, P2)
        .agg(row_count().cast("int").alias("numberOfFlightsTogether"), F.min("d").alias("From"), F.max("d").alias("To"))
        .where(F.col("numberOfFlightsTogether") > more_than)
    )


def flown_together_detail(bookings: DataFrame, passengers: DataFrame, more_than: int = 3) -> DataFrame:
    """One row per qualifying pair and shared flight: the pair's count and
    the flight's representative route and (valid) date.
    """
    pairs = frequent_pairs(registered_bookings(bookings, passengers), more_than + 1)
    shared = (
        pairs.repartition(P1, P2)
        .groupBy(P1, P2)
        # In a struct, as a list leaves out nulls.
        .agg(row_count().alias("numberOfFlightsTogether"), F.collect_list(F.struct("flightId")).alias("flights"))
        .where(F.col("numberOfFlightsTogether") > more_than)
        .select(P1, P2, "numberOfFlightsTogether", F.inline("flights"))
    )
    reps = flight_representatives(bookings).withColumnRenamed("flightId", "_f")
    return shared.join(reps, shared["flightId"].eqNullSafe(reps["_f"]), "inner").select(
        P1,
        P2,
        F.col("numberOfFlightsTogether").cast("int").alias("numberOfFlightsTogether"),
        F.col("rep.from").alias("From"),
        F.col("rep.to").alias("To"),
        readable_date(F.col("rep.date")).alias("Date"),
    )
