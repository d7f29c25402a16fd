"""Data-quality reports on the booking table: cleaning, repeated bookings,
conflicting flight rows and the shapes of date text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.aggregates import row_count
from contrail.functions.dates import ISO_SHAPE, readable_date

WHITE_EDGES = r"^\s+|\s+\z"


def normalise_code(c: Column) -> Column:
    """Country code without surrounding white space, upper-cased."""
    return F.upper(F.regexp_replace(c, WHITE_EDGES, ""))


def bookings_clean(bookings: DataFrame) -> DataFrame:
    """Booking rows with both ids, codes trimmed and upper-cased, dates typed
    (null when unreadable), and exact repeats collapsed into one row that
    keeps the smallest ``seq`` and the number of copies."""
    cleaned = bookings.where(F.col("passengerId").isNotNull() & F.col("flightId").isNotNull()).select(
        "passengerId",
        "flightId",
        normalise_code(F.col("from")).alias("from"),
        normalise_code(F.col("to")).alias("to"),
        readable_date("date").alias("flight_date"),
        "seq",
    )
    return cleaned.groupBy("passengerId", "flightId", "from", "to", "flight_date").agg(
        F.min("seq").alias("seq"), row_count().cast("int").alias("copies")
    ).select("passengerId", "flightId", "from", "to", "flight_date", "seq", "copies")


def booking_multiplicity(bookings: DataFrame) -> DataFrame:
    """(passenger, flight) combinations on two or more rows, with the number
    of rows and of distinct (from, to, date) among them (null a value)."""
    return (
        bookings.groupBy("passengerId", "flightId")
        .agg(
            row_count().alias("rows"),
            F.count_distinct(F.struct("from", "to", "date")).cast("int").alias("distinct_rows"),
        )
        .where(F.col("rows") >= 2)
    )


def flight_route_conflicts(bookings: DataFrame) -> DataFrame:
    """Flights whose rows disagree on (from, to, date), with the number of
    variants, the row count and the most common non-null date text (ties to
    the smallest)."""
    flights = bookings.where(F.col("flightId").isNotNull())
    per_flight = flights.groupBy("flightId").agg(
        F.count_distinct(F.struct("from", "to", "date")).cast("int").alias("variants"),
        row_count().alias("rows"),
    ).where(F.col("variants") > 1)
    date_counts = (
        flights.where(F.col("date").isNotNull())
        .groupBy("flightId", "date")
        .agg(row_count().alias("n"))
        .groupBy("flightId")
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("date").alias("d"))).alias("best"))
        .select("flightId", F.col("best.d").alias("majority_date"))
    )
    return per_flight.join(date_counts, "flightId", "left").select("flightId", "variants", "rows", "majority_date")


def _clean_route(bookings: DataFrame) -> DataFrame:
    """Booking rows with codes trimmed and upper-cased (empty: null) and the
    date as a calendar day."""
    return bookings.select(
        "passengerId",
        "flightId",
        F.nullif(normalise_code(F.col("from")), F.lit("")).alias("from"),
        F.nullif(normalise_code(F.col("to")), F.lit("")).alias("to"),
        readable_date("date").alias("flight_date"),
    )


def double_bookings(bookings: DataFrame) -> DataFrame:
    """Passengers booked on several flights out of one country on one day."""
    rows = bookings.select(
        "passengerId", readable_date("date").alias("flight_date"), normalise_code(F.col("from")).alias("from"), "flightId"
    ).dropna()
    return (
        rows.groupBy("passengerId", "flight_date", "from", "flightId")
        .agg(row_count().alias("n"))
        .groupBy("passengerId", "flight_date", "from")
        .agg(F.count("*").alias("flights"), F.sum("n").alias("bookings"))
        .where("flights > 1")
    )


def flight_register(bookings: DataFrame) -> DataFrame:
    """One row per flight: its most common origin, destination and date (ties to
    the smallest), its rows and passengers, and the rows that deviate."""
    rows = _clean_route(bookings.where(F.col("flightId").isNotNull()))
    variants = rows.groupBy("flightId", "from", "to", "flight_date").agg(row_count().alias("n"))
    agreed = ("from", "to", "flight_date")
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in agreed]))
    common = (
        variants.select("flightId", "n", values.alias("v"))
        .where("v.value is not null")
        .groupBy("flightId", "v.name", "v.value")
        .agg(F.sum("n").alias("n"))
        .groupBy("flightId")
        .agg(*[F.min(F.when(F.col("name") == c, F.struct(-F.col("n"), "value")))["value"].alias(f"_{c}") for c in agreed])
    )
    deviates = F.lit(False)
    for c in agreed:
        deviates = deviates | F.coalesce(F.col(c).cast("string") != F.col(f"_{c}"), F.lit(False))
    passengers = rows.groupBy("flightId").agg(F.count_distinct("passengerId").alias("passengers"))
    return (
        variants.join(common, "flightId", "left")
        .groupBy("flightId", *[f"_{c}" for c in agreed])
        .agg(F.sum("n").alias("bookings"), F.sum(F.when(deviates, F.col("n")).otherwise(0)).alias("deviating"))
        .join(passengers, "flightId")
        .select(
            "flightId",
            F.col("_from").alias("from"),
            F.col("_to").alias("to"),
            F.col("_flight_date").cast("date").alias("flight_date"),
            "bookings",
            "passengers",
            "deviating",
        )
    )


def date_format(c: Column) -> Column:
    """Shape class of a date text, first match wins."""
    iso_real = F.try_to_date(c, "yyyy-M-d")
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c.rlike(ISO_SHAPE) & iso_real.isNotNull(), F.lit("iso"))
        .when(c.rlike(ISO_SHAPE), F.lit("iso_impossible"))
        .when(readable_date(c).isNotNull(), F.lit("unpadded"))
        .when(c.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"), F.lit("slash"))
        .when(c.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"), F.lit("day_first"))
        .otherwise(F.lit("other"))
    )


def date_format_audit(bookings: DataFrame) -> DataFrame:
    """Booking rows per date shape, with the smallest example text."""
    return bookings.groupBy(date_format(F.col("date")).alias("format")).agg(
        row_count().alias("rows"), F.min("date").alias("example")
    )
