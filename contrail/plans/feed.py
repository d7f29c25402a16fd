"""Loading delivered CSV files: parsing, validation, audit, ingest and
register upserts, and the classic reports run end to end on the raw files.

Every data line is validated independently; the first failing check names
the reason a line is rejected:

* ``malformed``  - unclosed quote, text after a closing quote, or a field
  count different from the header's;
* ``bad_id``     - passengerId (and, for bookings, flightId) is not a
  decimal 64-bit integer;
* ``bad_route``  - bookings only: from or to is missing or blank;
* ``bad_date``   - bookings only: date is not a real ``yyyy-MM-dd`` date;
* ``unknown_file`` - the file is neither a booking nor a passenger file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.aggregates import row_count
from contrail.functions.dates import iso_strict_date
from contrail.functions.ids import parse_int64
from contrail.operators.ranking import top_k
from contrail.operators.runs import first_seen_origins, text_run_score
from contrail.plans import cotravel, flyers, traffic
from contrail.plans.quality import normalise_code
from contrail.sources import feed as fd

ALL_COLUMNS = ["passengerId", "flightId", "from", "to", "date", "firstName", "lastName"]


def _blank(c) -> F.Column:
    return c.isNull() | (F.regexp_replace(c, r"\s", "") == F.lit(""))


def validated_lines(feed: DataFrame) -> DataFrame:
    """Every data line of every delivered file with its fields bound by
    header name, typed ids, and ``reason`` (null for an accepted line)."""
    parsed = fd.parse_lines(feed)
    bound = parsed.select(
        "file", "line_no", "received_at", "kind", "text", "fields", "header", *fd.bind_fields(ALL_COLUMNS)
    )
    flights = F.col("kind") == fd.FLIGHTS
    malformed = F.col("fields").isNull() | (F.size("fields") != F.size("header"))
    pid = parse_int64("passengerId")
    fid = parse_int64("flightId")
    reason = (
        F.when(F.col("kind") == fd.OTHER, F.lit("unknown_file"))
        .when(malformed, F.lit("malformed"))
        .when(pid.isNull() | (flights & fid.isNull()), F.lit("bad_id"))
        .when(flights & (_blank(F.col("from")) | _blank(F.col("to"))), F.lit("bad_route"))
        .when(flights & iso_strict_date("date").isNull(), F.lit("bad_date"))
    )
    return bound.withColumn("reason", reason)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Of validated lines, each rejected one with the first reason it fails."""
    return lines.where(F.col("reason").isNotNull()).select("file", "line_no", F.col("text").alias("line"), "reason")


def booking_rows(lines: DataFrame) -> DataFrame:
    """Of validated lines, the accepted bookings as typed rows: ids as integers,
    codes trimmed and upper-cased, the date as a date, with the file's arrival time."""
    return lines.where((F.col("kind") == fd.FLIGHTS) & F.col("reason").isNull()).select(
        "file",
        "line_no",
        "received_at",
        parse_int64("passengerId").alias("passengerId"),
        parse_int64("flightId").alias("flightId"),
        normalise_code(F.col("from")).alias("from"),
        normalise_code(F.col("to")).alias("to"),
        iso_strict_date("date").alias("date"),
    )


def correction_rows(lines: DataFrame) -> DataFrame:
    """Of validated lines, the accepted register corrections: typed id, names as
    written (empty as null)."""
    return lines.where((F.col("kind") == fd.PASSENGERS) & F.col("reason").isNull()).select(
        parse_int64("passengerId").alias("passengerId"), "received_at", "file", "line_no", "firstName", "lastName"
    )


def file_reports(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """One load report per delivered file of ``feed``; ``lines`` are its validated
    lines."""
    text = fd.drop_trailing_cr(F.col("line"))
    kind = F.col("kind") if "kind" in feed.columns else fd.file_kind(F.col("file"))
    physical = feed.groupBy("file").agg(
        F.first(kind).alias("kind"),
        F.max("received_at").alias("received_at"),
        row_count().alias("lines"),
        F.count_if((F.col("line_no") > 1) & (text == F.lit(""))).alias("empty_lines"),
    )
    data = lines.groupBy("file").agg(
        F.count_if(F.col("reason").isNotNull()).alias("rejected_rows"),
        F.count_distinct("text").alias("distinct_lines"),
    )
    joined = physical.join(data, "file", "left")
    data_lines = F.col("lines") - 1 - F.col("empty_lines")
    rejected = F.coalesce("rejected_rows", F.lit(0)).cast("bigint")
    return joined.select(
        "file",
        "kind",
        "received_at",
        "lines",
        "empty_lines",
        data_lines.alias("data_lines"),
        (data_lines - rejected).alias("valid_rows"),
        rejected.alias("rejected_rows"),
        (data_lines - F.coalesce("distinct_lines", F.lit(0))).cast("bigint").alias("repeated_lines"),
    )


def newest_corrections(corrections: DataFrame) -> DataFrame:
    """Per passenger id, the newest correction: latest arrival, then greatest file
    name, then greatest line number."""
    newest = F.max(F.struct("received_at", "file", "line_no", "firstName", "lastName")).alias("n")
    return corrections.groupBy("passengerId").agg(newest).select("passengerId", "n.*")


def quarantine_bad_feed_rows(feed: DataFrame) -> DataFrame:
    """Each rejected data line with the first reason it fails."""
    return rejected_lines(validated_lines(feed))


def ingest_feed_bookings(feed: DataFrame) -> DataFrame:
    """The typed rows of all accepted booking lines."""
    return booking_rows(validated_lines(feed))


def feed_file_audit(feed: DataFrame) -> DataFrame:
    """One load report per delivered file."""
    return file_reports(feed, validated_lines(feed))


def merge_register(register: DataFrame, corrections: DataFrame) -> DataFrame:
    """The register after applying one newest correction per id: matching
    rows take the correction's names, other rows are unchanged (null ids
    included) and ids new to the register are added once."""
    c = corrections.select(
        "passengerId", F.col("firstName").alias("_f"), F.col("lastName").alias("_l"), F.lit(True).alias("_hit")
    )
    updated = register.join(c, "passengerId", "left").select(
        "passengerId",
        F.when(F.col("_hit"), F.col("_f")).otherwise(F.col("firstName")).alias("firstName"),
        F.when(F.col("_hit"), F.col("_l")).otherwise(F.col("lastName")).alias("lastName"),
    )
    known = register.select("passengerId").where(F.col("passengerId").isNotNull()).distinct()
    added = corrections.join(known, "passengerId", "left_anti").select("passengerId", "firstName", "lastName")
    return updated.unionByName(added)


def passenger_upsert(passengers: DataFrame, feed: DataFrame) -> DataFrame:
    """The passenger register after merging the delivered corrections."""
    return merge_register(passengers, newest_corrections(correction_rows(validated_lines(feed))))


# --- the classic reports run end to end on delivered files --------------------


def flights_by_month_csv(feed: DataFrame) -> DataFrame:
    """Monthly traffic from delivered booking files read by header name."""
    return traffic.flights_by_month(fd.scan_flights(feed))


def frequent_flyers_csv(feed: DataFrame, limit: int = 100) -> DataFrame:
    """Frequent flyers from delivered booking and passenger files."""
    return flyers.frequent_flyers(fd.scan_flights(feed), fd.scan_passengers(feed), limit)


def flights_together_csv(feed: DataFrame, more_than: int = 3) -> DataFrame:
    """Co-traveller pairs from delivered files with ids kept as text."""
    return cotravel.flights_together(fd.scan_flight_strings(feed), fd.scan_passenger_strings(feed), more_than)


def longest_run_csv(feed: DataFrame, home: str = "UK", limit: int = 100) -> DataFrame:
    """The longest-run report over delivered booking lines split by position,
    grouped by the id text in line order (file name, then line number)."""
    rows = fd.scan_positional(feed).withColumn("_order", F.struct("file", "line_no"))
    groups = rows.select("passengerId").where(F.col("passengerId").isNotNull()).distinct()
    firsts = first_seen_origins(rows, key="passengerId", code="from", order="_order")
    scored = groups.join(firsts, "passengerId", "left").select(
        parse_int64("passengerId").alias("id"),
        text_run_score(F.coalesce(F.col("first_seen"), F.array().cast("array<string>")), home).alias("longestRun"),
    )
    valid = scored.where(F.col("id").isNotNull())
    return top_k(
        valid.select(F.col("id").alias("passengerId"), "longestRun"),
        [F.desc("longestRun"), F.asc("passengerId")],
        limit,
    )
