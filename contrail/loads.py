"""Loading delivered files into the booking table and the passenger register.

A load takes the files that no earlier load took and publishes, as one batch of
the store: the accepted bookings, the rejected lines with their reasons
(``quarantine``), a report per file (``audit``), the newest correction per
passenger (``corrections``) and the register with all corrections applied. A load
that breaks off leaves nothing behind; one without new files adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.schema import PASSENGER, conform
from contrail.operators.lineage import written
from contrail.plans import feed as fp
from contrail.sources.batches import publish, published, read_batches, read_latest

AUDIT_SCHEMA = (
    "file string, kind string, received_at timestamp, lines bigint, empty_lines bigint, data_lines bigint, "
    "valid_rows bigint, rejected_rows bigint, repeated_lines bigint"
)
BOOKING_SCHEMA = "passengerId bigint, flightId bigint, from string, to string, date string, seq bigint"
CORRECTION_SCHEMA = (
    "passengerId bigint, received_at timestamp, file string, line_no bigint, firstName string, lastName string"
)
QUARANTINE_SCHEMA = "file string, line_no bigint, line string, reason string"
REGISTER_SCHEMA = "passengerId bigint, firstName string, lastName string"

LINES_PER_STRETCH = 1_000_000


def numbered(rows: DataFrame, last: int, lines_per_stretch: int = LINES_PER_STRETCH) -> DataFrame:
    """``rows`` with ``seq``, counting on from ``last`` in order of arrival, file and
    line. Stretches of lines are counted first, so that no task sorts a whole file."""
    rows = rows.withColumn("stretch", F.floor(F.col("line_no") / lines_per_stretch))
    counts = rows.groupBy("received_at", "file", "stretch").agg(F.count(F.lit(1)).alias("n"))
    # One row for each stretch: small enough for a single running sum.
    before = Window.orderBy("received_at", "file", "stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("file", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("file", "stretch").orderBy("line_no")
    place = F.lit(last) + F.col("start") + F.row_number().over(within)
    return rows.join(starts, ["file", "stretch"]).withColumn("seq", place.cast("bigint"))


def stored_bookings(bookings: DataFrame, store: str) -> DataFrame:
    """The booking table ``bookings`` with all rows loaded into ``store``."""
    loaded = read_batches(bookings.sparkSession, store, "bookings", BOOKING_SCHEMA)
    return conform(bookings, loaded.schema).unionByName(loaded)


def stored_register(passengers: DataFrame, store: str) -> DataFrame:
    """The register as the last load left it; ``passengers`` before the first."""
    spark = passengers.sparkSession
    if published(spark, store):
        return read_latest(spark, store, "register", REGISTER_SCHEMA)
    return conform(passengers, PASSENGER)


def merged_register(spark: SparkSession, corrections: DataFrame, passengers: DataFrame, store: str) -> dict[str, DataFrame]:
    """The tables ``corrections`` and ``register`` after new corrections; one that
    arrives after a newer one of the same passenger changes nothing."""
    known = read_latest(spark, store, "corrections", CORRECTION_SCHEMA)
    newest = fp.newest_corrections(known.unionByName(corrections))
    return {"corrections": newest, "register": fp.merge_register(stored_register(passengers, store), newest)}


def load_deliveries(feed: DataFrame, bookings: DataFrame, passengers: DataFrame, store: str) -> None:
    """Load the files of ``feed`` (rows of file, line_no, received_at and line) that
    are new to ``store``, which extends ``bookings`` and ``passengers``."""
    spark = feed.sparkSession
    loaded = read_batches(spark, store, "audit", AUDIT_SCHEMA).select("file")
    new = feed.join(loaded, "file", "left_anti")
    if new.isEmpty():
        return
    lines = written(fp.validated_lines(new), "validated-lines")
    last = stored_bookings(bookings, store).agg(F.max("seq")).first()[0] or 0
    rows = numbered(fp.booking_rows(lines), last).withColumn("date", F.col("date").cast("string"))
    number = max(published(spark, store), default=-1) + 1
    publish(
        spark,
        store,
        number,
        lambda: {
            "bookings": rows.select("passengerId", "flightId", "from", "to", "date", "seq"),
            "quarantine": fp.rejected_lines(lines),
            "audit": fp.file_reports(new, lines),
            **merged_register(spark, fp.correction_rows(lines), passengers, store),
        },
    )
