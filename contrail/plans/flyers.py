"""Passenger-level reports: frequent flyers, profiles, homes, cohorts and
register checks.

Counts are aggregated per passenger *before* any join to the register, so a
join never sees more than one row per passenger and id. The register is not
broadcast by hint: it grows with the data, and adaptive execution switches to
a broadcast at run time only when the side measured at run time is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.aggregates import row_count, spread
from contrail.functions.dates import readable_date
from contrail.functions.text import name_key
from contrail.operators.ranking import top_k, top_k_per_group

def registered_ids(passengers: DataFrame) -> DataFrame:
    """Distinct non-null passenger ids of the register."""
    return passengers.select("passengerId").where(F.col("passengerId").isNotNull()).distinct()


def frequent_flyers(bookings: DataFrame, passengers: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` registered passengers with the most booking rows.

    Rows are counted per passenger id (repeats count), then joined to every
    register row with that id, so unknown ids take no slot and an id
    registered twice gives two rows. Ties are broken by id, then names.
    """
    counts = (
        bookings.where(F.col("passengerId").isNotNull())
        .groupBy("passengerId")
        .agg(row_count().alias("numberOfFlights"))
    )
    joined = counts.join(passengers.where(F.col("passengerId").isNotNull()), "passengerId", "inner")
    order = [
        F.desc("numberOfFlights"),
        F.asc_nulls_first("passengerId"),
        F.asc_nulls_first("firstName"),
        F.asc_nulls_first("lastName"),
    ]
    return top_k(joined.select("passengerId", "numberOfFlights", "firstName", "lastName"), order, limit)


def frequent_flyers_by_year(bookings: DataFrame, passengers: DataFrame, k: int = 10) -> DataFrame:
    """The k registered passengers with the most booking rows in each year of
    a readable flight date, ranked 1..k (ties by smaller id)."""
    per_year = (
        bookings.select("passengerId", F.year(readable_date("date")).cast("int").alias("year"))
        .where(F.col("passengerId").isNotNull() & F.col("year").isNotNull())
        .groupBy("year", "passengerId")
        .agg(row_count().alias("bookings"))
        .join(registered_ids(passengers), "passengerId", "left_semi")
    )
    ranked = top_k_per_group(per_year, ["year"], [F.desc("bookings"), F.asc("passengerId")], k)
    return ranked.select("year", "rank", "passengerId", "bookings")


def repeat_bookings(bookings: DataFrame, passengers: DataFrame, more_than: int = 3) -> DataFrame:
    """Per registered passenger, the number of flights (null flight id one
    value) on which it holds more than ``more_than`` booking rows; zeros
    dropped; one row per register row; sorted by the count descending."""
    known = bookings.select("passengerId", "flightId").where(F.col("passengerId").isNotNull())
    per_passenger = (
        spread(known, "passengerId", "flightId")
        .groupBy("passengerId", "flightId")
        .agg(row_count().alias("n"))
        .where(F.col("n") > more_than)
        .groupBy("passengerId")
        .agg(row_count().cast("int").alias("numberOfFlightsTogether"))
    )
    joined = per_passenger.join(
        passengers.select("passengerId").where(F.col("passengerId").isNotNull()), "passengerId", "inner"
    )
    return joined.select(
        F.col("passengerId").alias("passenger1Id"), "numberOfFlightsTogether"
    ).orderBy(F.desc("numberOfFlightsTogether"))


def passenger_profile(bookings: DataFrame, passengers: DataFrame) -> DataFrame:
    """One row per flying passenger: rows, distinct flights, distinct country
    codes touched, first and last readable date, and registration."""
    d = readable_date("date")
    per = (
        bookings.where(F.col("passengerId").isNotNull())
        .groupBy("passengerId")
        .agg(
            row_count().alias("bookings"),
            F.count_distinct("flightId").alias("flights"),
            # Sets of codes are bounded by the code list, not by the rows.
            F.size(F.array_union(F.collect_set("from"), F.collect_set("to"))).alias("countries"),
            F.min(d).alias("first_date"),
            F.max(d).alias("last_date"),
        )
    )
    flag = registered_ids(passengers).withColumn("registered", F.lit(True))
    return per.join(flag, "passengerId", "left").select(
        "passengerId",
        "bookings",
        "flights",
        F.col("countries").cast("int").alias("countries"),
        "first_date",
        "last_date",
        F.coalesce("registered", F.lit(False)).alias("registered"),
    )


def country_visits(bookings: DataFrame) -> DataFrame:
    """``(passengerId, from, n)``: rows departing from each code that a passenger touches
    (null: no code), 0 for a mere destination."""
    ends = F.array(
        F.struct(F.col("from"), F.lit(1).alias("n")),
        F.struct(F.col("to").alias("from"), F.lit(0).alias("n")),
    )
    touched = bookings.where(F.col("passengerId").isNotNull()).select("passengerId", F.inline(ends))
    return touched.groupBy("passengerId", "from").agg(F.sum("n").alias("n"))


def home_country(bookings: DataFrame, visits: DataFrame | None = None) -> DataFrame:
    """Each passenger's most frequent departure code (ties to the smallest),
    its departures and its share of the passenger's rows with a code. ``visits``:
    the ``country_visits`` of ``bookings``, if they are at hand."""
    if visits is None:
        visits = bookings.where(F.col("passengerId").isNotNull()).groupBy("passengerId", "from").agg(row_count().alias("n"))
    best = visits.where(F.col("from").isNotNull() & (F.col("n") > 0)).groupBy("passengerId").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("from").alias("code"))).alias("best"),
        # Apart from the code: whoever needs only the share compares no texts.
        F.max("n").alias("departures"),
        F.sum("n").alias("total"),
    )
    return best.select(
        "passengerId",
        F.col("best.code").alias("home"),
        "departures",
        (F.col("departures") / F.col("total")).cast("double").alias("share"),
    )


def first_flight_cohorts(bookings: DataFrame) -> DataFrame:
    """Cohorts by the month of each passenger's first readable flight date,
    with how many of a cohort fly k months later (k >= 0)."""
    active = (
        bookings.select("passengerId", F.trunc(readable_date("date"), "month").alias("m"))
        .where(F.col("passengerId").isNotNull() & F.col("m").isNotNull())
        .distinct()
    )
    cohort = active.groupBy("passengerId").agg(F.min("m").alias("c"))
    joined = active.join(cohort, "passengerId")
    offset = F.months_between("m", "c").cast("int")
    return (
        joined.groupBy(
            F.year("c").cast("int").alias("cohort_year"),
            F.month("c").cast("int").alias("cohort_month"),
            offset.alias("offset"),
        )
        .agg(row_count().alias("passengers"))
    )


def unknown_passenger_bookings(bookings: DataFrame, passengers: DataFrame) -> DataFrame:
    """Ids booking flights but missing from the register, with their rows,
    distinct flights and first ``seq``."""
    flying = (
        bookings.where(F.col("passengerId").isNotNull())
        .groupBy("passengerId")
        .agg(
            row_count().alias("bookings"),
            F.count_distinct("flightId").alias("flights"),
            F.min("seq").alias("first_seq"),
        )
    )
    return flying.join(registered_ids(passengers), "passengerId", "left_anti")


def passengers_never_flown(bookings: DataFrame, passengers: DataFrame) -> DataFrame:
    """Registered ids with no booking at all, with their register row count."""
    flown = bookings.select("passengerId").where(F.col("passengerId").isNotNull()).distinct()
    return (
        passengers.where(F.col("passengerId").isNotNull())
        .groupBy("passengerId")
        .agg(row_count().cast("int").alias("register_rows"))
        .join(flown, "passengerId", "left_anti")
    )


def duplicate_passenger_ids(passengers: DataFrame) -> DataFrame:
    """Ids registered more than once (null ids one group), the number of
    different (firstName, lastName) spellings, and whether all agree."""
    return (
        passengers.groupBy("passengerId")
        .agg(
            row_count().cast("int").alias("rows"),
            F.count_distinct(F.struct("firstName", "lastName")).cast("int").alias("name_variants"),
        )
        .where(F.col("rows") >= 2)
        .withColumn("exact_repeat", F.col("name_variants") == 1)
    )


def name_variants(passengers: DataFrame) -> DataFrame:
    """Normalised names (NFC, lower case, single spaces) held by two or more
    distinct ids: candidates for one person registered under several ids."""
    keyed = (
        passengers.where(
            F.col("passengerId").isNotNull()
            & (F.col("firstName").isNotNull() | F.col("lastName").isNotNull())
        )
        .select(name_key("firstName", "lastName").alias("name_key"), "passengerId")
        .distinct()
    )
    return (
        keyed.groupBy("name_key")
        .agg(F.array_sort(F.collect_list("passengerId")).alias("ids"))
        .select("name_key", "ids", F.size("ids").cast("int").alias("passengers"))
        .where(F.col("passengers") >= 2)
    )
