"""Itinerary reports: runs of countries, trips and next destinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.aggregates import row_count
from contrail.functions.dates import readable_date
from contrail.operators.lineage import written
from contrail.operators.ranking import top_k
from contrail.operators.runs import first_seen_origins, first_seen_run, island_runs
from contrail.plans.flyers import home_country

#: The legs of a passenger with more booking rows (a placeholder account) are ordered day by day.
MANY_ROWS = 10_000


def _top_runs(runs: DataFrame, limit: int | None) -> DataFrame:
    if limit is None:
        return runs
    return top_k(runs, [F.desc("longestRun"), F.asc("passengerId")], limit)


def longest_run(bookings: DataFrame, home: str = "UK", limit: int | None = 100) -> DataFrame:
    """Per passenger, the longest stretch of first-seen departure codes on
    either side of ``home`` by the text procedure; the top ``limit`` by run
    length, ties by passenger id."""
    return _top_runs(first_seen_run(bookings, home), limit)


def longest_run_itinerary(bookings: DataFrame, home: str = "UK", limit: int | None = 100) -> DataFrame:
    """Per passenger, the most distinct countries in one stretch of the dated
    itinerary (date text, flight id, seq) that does not touch ``home``."""
    return _top_runs(island_runs(bookings, home), limit)


def longest_run_by_home(bookings: DataFrame) -> DataFrame:
    """``longest_run_itinerary`` with each passenger's own home (its most
    frequent departure code) and no limit."""
    homes = written(home_country(bookings).select("passengerId", "home"), "homes")
    # The rows of a busy passenger stay where they are: dealt out by passenger, one task would sort them all.
    usual, busy = usual_and_busy(bookings)
    busy_homes = homes.join(busy.select("passengerId").distinct(), "passengerId", "left_semi")
    with_home = usual.join(homes, "passengerId").unionByName(busy.join(F.broadcast(busy_homes), "passengerId"))
    runs = island_runs(with_home, home_column="home")
    return homes.join(runs, "passengerId", "inner").select(
        "passengerId", "home", F.col("longestRun").alias("longest_run")
    )


def passenger_itineraries(bookings: DataFrame) -> DataFrame:
    """Each passenger's departure codes in file order (``origins``), the same
    keeping first occurrences (``first_seen``) and the number of legs.

    The full list is the output itself, so it is collected per passenger;
    ``first_seen`` is built from a pre-aggregated (passenger, code) table.
    """
    rows = bookings.where(F.col("passengerId").isNotNull() & F.col("from").isNotNull())
    origins = rows.groupBy("passengerId").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("seq"), F.col("from").alias("c")))), lambda x: x["c"]
        ).alias("origins")
    )
    return origins.join(first_seen_origins(bookings), "passengerId").select(
        "passengerId", "origins", "first_seen", F.size("origins").cast("int").alias("legs")
    )


def passenger_legs(bookings: DataFrame) -> DataFrame:
    """One leg per passenger and flight: the smallest of its rows on that
    flight by (date, from, to), kept when the route is known and the date is
    readable. Columns passengerId, flightId, d (date), from, to."""
    legs = (
        bookings.where(F.col("passengerId").isNotNull() & F.col("flightId").isNotNull())
        .groupBy("passengerId", "flightId")
        .agg(F.min(F.struct("date", "from", "to")).alias("r"))
    )
    return legs.select(
        "passengerId",
        "flightId",
        readable_date(F.col("r.date")).alias("d"),
        F.col("r.from").alias("from"),
        F.col("r.to").alias("to"),
    ).where(F.col("from").isNotNull() & F.col("to").isNotNull() & F.col("d").isNotNull())


def usual_and_busy(bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The booking rows of passengers with up to ``MANY_ROWS`` of them, dealt out by
    passenger, and those of the others. These are few: one in ``MANY_ROWS`` rows at most."""
    counts = bookings.where(F.col("passengerId").isNotNull()).groupBy("passengerId").agg(row_count().alias("_n"))
    busy = F.broadcast(counts.where(F.col("_n") > MANY_ROWS).select("passengerId"))
    usual = bookings.join(busy, "passengerId", "left_anti").repartition("passengerId")
    return usual, bookings.join(busy, "passengerId", "left_semi")


def ordered_legs(bookings: DataFrame) -> DataFrame:
    """The legs of all passengers, each with its previous one as in ``legs_with_previous``."""
    usual, busy = usual_and_busy(bookings)
    return _with_previous(passenger_legs(usual)).unionByName(legs_with_previous(passenger_legs(busy)))


def _with_previous(legs: DataFrame) -> DataFrame:
    """``legs_with_previous`` by one window over a passenger's legs."""
    line = Window.partitionBy("passengerId").orderBy("d", "flightId")
    previous = {"prev_to": "to", "prev_d": "d", "prev_flight": "flightId"}
    return legs.select("*", *[F.lag(column).over(line).alias(name) for name, column in previous.items()])


def legs_with_previous(legs: DataFrame) -> DataFrame:
    """Each leg with the destination, date and flight of the passenger's previous leg
    (order: date, then flight id), or nulls for the first leg.

    Instead of one window over a passenger's whole history (one task for a
    passenger holding a large share of the rows), legs are ordered in two
    levels: within one passenger-day by a window, and across days by a window
    over the passenger's day summaries (at most one row per calendar day).
    """
    in_day = Window.partitionBy("passengerId", "d").orderBy("flightId")
    x = legs.select(
        "*",
        F.lag("to").over(in_day).alias("_prev_to_day"),
        F.lag("flightId").over(in_day).alias("_prev_flight_day"),
        (F.row_number().over(in_day) == 1).alias("_first_of_day"),
    )
    across = Window.partitionBy("passengerId").orderBy("d")
    days = (
        legs.groupBy("passengerId", "d")
        .agg(F.max(F.struct("flightId", "to")).alias("_last"))
        .select(
            "passengerId",
            "d",
            F.lag(F.col("_last.to")).over(across).alias("_prev_day_to"),
            F.lag("d").over(across).alias("_prev_day"),
            F.lag(F.col("_last.flightId")).over(across).alias("_prev_day_flight"),
        )
    )
    joined = x.join(days, ["passengerId", "d"])
    return joined.select(
        "passengerId",
        "flightId",
        "d",
        "from",
        "to",
        F.when(F.col("_first_of_day"), F.col("_prev_day_to")).otherwise(F.col("_prev_to_day")).alias("prev_to"),
        F.when(F.col("_first_of_day"), F.col("_prev_day")).otherwise(F.col("d")).alias("prev_d"),
        F.when(F.col("_first_of_day"), F.col("_prev_day_flight")).otherwise(F.col("_prev_flight_day")).alias("prev_flight"),
    )


def number_in_order(flagged: DataFrame, flag: str, name: str) -> DataFrame:
    """Running count of ``flag`` (0/1) per passenger in (date, flight) order,
    computed as per-day running counts plus offsets from a window over the
    passenger's day totals."""
    in_day = Window.partitionBy("passengerId", "d").orderBy("flightId").rowsBetween(Window.unboundedPreceding, 0)
    across = Window.partitionBy("passengerId").orderBy("d").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        flagged.groupBy("passengerId", "d")
        .agg(F.sum(flag).alias("_n"))
        .select("passengerId", "d", F.coalesce(F.sum("_n").over(across), F.lit(0)).alias("_offset"))
    )
    local = flagged.withColumn("_local", F.sum(flag).over(in_day))
    return local.join(offsets, ["passengerId", "d"]).withColumn(
        name, (F.col("_offset") + F.col("_local")).cast("int")
    ).drop("_offset", "_local")


def passenger_trips(bookings: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Chains of legs where each leg departs from the previous arrival within
    ``max_gap_days`` days; numbered per passenger from 1."""
    usual, busy = usual_and_busy(bookings)
    so_far = Window.partitionBy("passengerId").orderBy("d", "flightId").rowsBetween(Window.unboundedPreceding, 0)
    starts = _trip_starts(_with_previous(passenger_legs(usual)), max_gap_days)
    numbered = starts.withColumn("trip", F.sum("_start").over(so_far).cast("int"))
    busy_starts = _trip_starts(legs_with_previous(passenger_legs(busy)), max_gap_days)
    return _trip_rows(numbered).unionByName(_trip_rows(number_in_order(busy_starts, "_start", "trip")))


def _trip_starts(legs: DataFrame, max_gap_days: int) -> DataFrame:
    """``legs`` with ``_start``: 1 for the first leg of a trip, else 0."""
    return legs.withColumn(
        "_start",
        F.when(
            F.col("prev_to").isNotNull()
            & (F.col("from") == F.col("prev_to"))
            & (F.datediff(F.col("d"), F.col("prev_d")) <= max_gap_days),
            0,
        ).otherwise(1),
    )


def _trip_rows(numbered: DataFrame) -> DataFrame:
    return numbered.groupBy("passengerId", "trip").agg(
        F.min("d").alias("start_date"),
        F.max("d").alias("end_date"),
        row_count().cast("int").alias("legs"),
        F.min(F.struct("d", "flightId", "from")).alias("first"),
        F.max(F.struct("d", "flightId", "to")).alias("last"),
    ).select(
        "passengerId",
        "trip",
        "start_date",
        "end_date",
        "legs",
        F.col("first.from").alias("origin"),
        F.col("last.to").alias("destination"),
    )


def next_destination(bookings: DataFrame) -> DataFrame:
    """Predict each passenger's next destination with a first-order
    transition model learned from all consecutive leg pairs (destination of
    one leg to destination of the next), ties to the smallest code. Where nobody
    flew on, the prediction and its support are null."""
    legs = written(ordered_legs(bookings).select("passengerId", "flightId", "d", "to", "prev_to"), "legs")
    transitions = (
        legs.select(F.col("prev_to").alias("cur"), F.col("to").alias("nxt"))
        .where(F.col("cur").isNotNull())
        .groupBy("cur", "nxt")
        .agg(row_count().alias("n"))
    )
    model = transitions.groupBy("cur").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("nxt").alias("code"))).alias("best")
    ).select(F.col("cur").alias("current"), F.col("best.code").alias("predicted"), (-F.col("best.neg")).alias("support"))
    last = legs.groupBy("passengerId").agg(F.max(F.struct("d", "flightId", "to")).alias("l")).select(
        "passengerId", F.col("l.to").alias("current")
    )
    return last.join(model, "current", "left").select("passengerId", "current", "predicted", "support")
