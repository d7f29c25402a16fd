"""Who is who: reports that mend and read the passenger register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.schema import join_nested
from contrail.functions.text import name_key, nfc, squeeze_spaces
from contrail.operators.edit_distance import near_texts
from contrail.operators.lineage import written
from contrail.plans.feed import booking_rows, correction_rows, validated_lines

NAMES = ("firstName", "lastName")


def passenger_master(passengers: DataFrame, bookings: DataFrame) -> DataFrame:
    """One row per passenger id that is registered or flies, with the most common
    spelling of its first and of its last name (ties: the smallest), the number of its
    register rows and of their distinct spellings. The table is written to the work
    folder, so that later joins read it and plan with its size."""

    def read(name: str) -> Column:
        return F.nullif(squeeze_spaces(nfc(F.col(name))), F.lit(""))

    # Counted by spelling first: one id may hold many rows.
    spellings = (
        passengers.where("passengerId IS NOT NULL")
        .select("passengerId", *[read(n).alias(n) for n in NAMES])
        .groupBy("passengerId", *NAMES)
        .agg(F.count("*").alias("n"))
    )
    parts = F.explode(F.array(*[F.struct(F.lit(n).alias("part"), F.col(n).alias("name")) for n in NAMES])).alias("p")
    common = (
        spellings.select("passengerId", "n", parts)
        .groupBy("passengerId", "p.part", "p.name")
        .agg(F.sum("n").alias("n"))
        .where("name IS NOT NULL")
        .groupBy("passengerId")
        .agg(*[F.min(F.when(F.col("part") == n, F.struct(-F.col("n"), "name")))["name"].alias(n) for n in NAMES])
    )
    entries = spellings.groupBy("passengerId").agg(F.sum("n").alias("entries"), F.count("*").alias("spellings"))
    ids = passengers.select("passengerId").union(bookings.select("passengerId")).where("passengerId IS NOT NULL").distinct()
    master = ids.join(entries, "passengerId", "left").join(common, "passengerId", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("entries", "spellings")]
    return written(master.select("passengerId", *NAMES, *counts), "passenger-master")


def name_misspellings(passengers: DataFrame) -> DataFrame:
    """Pairs of registered names one or two edits apart, whatever their case, spacing and
    Unicode form, and how many passengers are registered under both."""
    named = passengers.where("passengerId IS NOT NULL AND (firstName IS NOT NULL OR lastName IS NOT NULL)")
    keyed = written(named.select(name_key(*NAMES).alias("name"), "passengerId").distinct(), "registered-names")
    pairs = written(near_texts(keyed.select("name").distinct(), "name"), "near-names")
    # Only passengers with several names can share a pair.
    several = keyed.groupBy("passengerId").agg(F.count("*").alias("names")).where("names > 1").select("passengerId")
    both = keyed.join(several, "passengerId")
    shared = (
        pairs.join(both.withColumnRenamed("name", "text1"), "text1")
        .join(both.withColumnRenamed("name", "text2"), ["text2", "passengerId"])
        .groupBy("text1", "text2")
        .agg(F.count("*").alias("shared_ids"))
    )
    return pairs.join(shared, ["text1", "text2"], "left").select(
        F.col("text1").alias("name1"), F.col("text2").alias("name2"), "edits", F.coalesce("shared_ids", F.lit(0)).alias("shared_ids")
    )


def names_at_booking(feed: DataFrame, passengers: DataFrame) -> DataFrame:
    """Each delivered booking with its passenger's name as known when the file arrived:
    that of the newest correction received until then, else the register's.

    A passenger's name is worked out once for every time at which anything about them
    arrived, so a passenger with very many bookings needs no long window."""
    lines = validated_lines(feed)
    bookings = booking_rows(lines).select("file", "line_no", "passengerId", "received_at")
    newest = F.struct("file", "line_no", *NAMES)
    corrections = correction_rows(lines).select("passengerId", "received_at", newest.alias("known"))
    asked = bookings.select("passengerId", "received_at", F.lit(None).cast(corrections.schema["known"].dataType).alias("known"))
    times = corrections.union(asked).groupBy("passengerId", "received_at").agg(F.max("known").alias("known"))
    until = Window.partitionBy("passengerId").orderBy("received_at")
    as_of = times.select("passengerId", "received_at", F.last("known", True).over(until).alias("known"))
    named = bookings.join(as_of, ["passengerId", "received_at"])
    smallest = F.min(F.struct(*[c for n in NAMES for c in (F.col(n).isNull().alias(f"no_{n}"), F.col(n))]))
    register = passengers.where("passengerId IS NOT NULL").groupBy("passengerId").agg(smallest.alias("known"))
    # Both sides know a name; kept apart, they can be told from each other.
    both = join_nested(named, register, "passengerId", "left")
    source = F.when(F.col("left.known").isNotNull(), "correction").when(F.col("right").isNotNull(), "register").otherwise("none")
    return both.select(
        *[f"left.{c}" for c in ("file", "line_no", "passengerId")],
        *[F.when(F.col("left.known").isNotNull(), F.col(f"left.known.{n}")).otherwise(F.col(f"right.known.{n}")).alias(n) for n in NAMES],
        source.alias("source"),
    )
