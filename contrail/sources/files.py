"""Readers for delivered CSV files on any Hadoop-compatible path.

``read_delivered_files`` turns a folder of delivered files into the same
``(file, line_no, received_at, line)`` rows the feed parsers work on, so the
by-header, string and positional readers below are the feed parsers applied
to real files. Line numbers are exact without holding a file in one task:
lines are numbered within each file block (a split read by one task) and the
blocks of a file are offset by a window over the per-block line counts.
``received_at`` is the file's modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.sources import feed as fd


def read_delivered_files(spark: SparkSession, path: str, kind: str | None = None) -> DataFrame:
    """One row per physical line of every file under ``path``. When ``kind``
    is given ('flights' or 'passengers'), every file is read as that kind
    whatever its name."""
    raw = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    per_block = raw.groupBy("file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select("file", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    in_block = Window.partitionBy("file", "_block").orderBy("_id")
    lines = raw.join(offsets, ["file", "_block"]).select(
        "file",
        (F.col("_offset") + F.row_number().over(in_block)).cast("bigint").alias("line_no"),
        "received_at",
        "line",
    )
    if kind is not None:
        lines = lines.withColumn("kind", F.lit(kind))
    return lines


def read_flights_csv(spark: SparkSession, path: str) -> DataFrame:
    """Booking files by header name; ids as 64-bit integers."""
    return fd.scan_flights(read_delivered_files(spark, path, fd.FLIGHTS))


def read_passengers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Passenger files by header name; the id as a 64-bit integer."""
    return fd.scan_passengers(read_delivered_files(spark, path, fd.PASSENGERS))


def read_flight_strings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Booking files by header name, every column kept as text."""
    return fd.scan_flight_strings(read_delivered_files(spark, path, fd.FLIGHTS))


def read_ordered_csv(spark: SparkSession, path: str) -> DataFrame:
    """Booking files split on every comma and bound by position; sort by
    (file, line_no) for line order."""
    return fd.scan_positional(read_delivered_files(spark, path, fd.FLIGHTS))
