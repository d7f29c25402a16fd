"""Who could have met whom: contact tracing and stays in one country at one time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.lineage import written
from contrail.plans.itineraries import ordered_legs
from contrail.plans.quality import flight_register

# The account that group seats are booked on stands for many people.
PLACEHOLDER = 1000


def contact_chains(bookings: DataFrame, start: dt.date | None = None) -> DataFrame:
    """The earliest day on which an infection aboard the flights of ``start`` (by default
    the first day) could have reached each passenger, and the flight it came by.

    A passenger reached on one day passes it on aboard any flight of a later day. Each
    round looks at the flights found in the round before: whoever was aboard takes it to
    their later flights. It ends when a round finds no further flight."""
    dates = flight_register(bookings).where("flight_date IS NOT NULL").select("flightId", "flight_date")
    seats = bookings.where(F.col("passengerId") != PLACEHOLDER).select("passengerId", "flightId").distinct()
    aboard = written(seats.join(dates, "flightId"), "aboard")
    first = F.lit(start) if start else F.lit(aboard.agg(F.min("flight_date")).first()[0])
    new = written(aboard.where(F.col("flight_date") == first).select("flightId").distinct(), "infected-flights")
    found = new
    while not new.isEmpty():
        carriers = aboard.join(new, "flightId").groupBy("passengerId").agg(F.min("flight_date").alias("since"))
        later = aboard.join(carriers, "passengerId").where("flight_date > since").select("flightId").distinct()
        new = written(later.join(found, "flightId", "left_anti"), "infected-flights")
        found = found.union(new)
    reached = aboard.join(found, "flightId").groupBy("passengerId").agg(F.min(F.struct("flight_date", "flightId")).alias("r"))
    return reached.select("passengerId", F.col("r.flight_date").alias("reached_on"), "r.flightId")


def passenger_stays(bookings: DataFrame, passengers: DataFrame) -> DataFrame:
    """Stays of registered passengers: a leg into a country, and the next leg out of it."""
    registered = passengers.where(F.col("passengerId") != PLACEHOLDER).select("passengerId")
    legs = ordered_legs(bookings).where(F.col("prev_to") == F.col("from"))
    return legs.join(registered, "passengerId", "left_semi").select(
        "passengerId",
        F.col("prev_flight").alias("flightId"),
        F.col("from").alias("country"),
        F.col("prev_d").alias("arrived"),
        F.col("d").alias("departed"),
    )


def _with_overlaps(stays: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``stays`` with the number of stays of equal ``keys`` that share a day with each,
    itself included: those begun by its last day, less those over before its first."""
    begun = stays.select(*keys, F.col("arrived").alias("day"), F.lit(1).alias("begun"), F.lit(0).alias("over"))
    over = stays.select(*keys, F.col("departed").alias("day"), F.lit(0), F.lit(1))
    days = begun.union(over).groupBy(*keys, "day").agg(F.sum("begun").alias("begun"), F.sum("over").alias("over"))
    line = Window.partitionBy(*keys).orderBy("day")
    before = line.rowsBetween(Window.unboundedPreceding, -1)
    totals = days.select(*keys, "day", F.sum("begun").over(line).alias("_begun"), F.coalesce(F.sum("over").over(before), F.lit(0)).alias("_over"))
    last = totals.select(*keys, F.col("day").alias("departed"), "_begun")
    first = totals.select(*keys, F.col("day").alias("arrived"), "_over")
    counted = stays.join(last, [*keys, "departed"]).join(first, [*keys, "arrived"])
    return counted.withColumn(name, F.col("_begun") - F.col("_over")).drop("_begun", "_over")


def overlapping_stays(bookings: DataFrame, passengers: DataFrame) -> DataFrame:
    """Each stay of a registered passenger in a country, with the number of stays of
    others there that share a day with it. Stays are counted by day, never paired."""
    stays = written(passenger_stays(bookings, passengers), "stays")
    counted = _with_overlaps(_with_overlaps(stays, ["country"], "all"), ["country", "passengerId"], "own")
    return counted.select("passengerId", "flightId", "country", "arrived", "departed", (F.col("all") - F.col("own")).alias("others"))
