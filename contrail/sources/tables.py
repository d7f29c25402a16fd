"""Readers for the booking store: the Parquet tables the reports run on.

Only the path is given; the reader never assumes a location. Catalyst prunes
the columns a report does not use and pushes its filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

BOOKINGS = "bookings"
PASSENGERS = "passengers"
FEED_LINES = "feed_lines"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking rows: passengerId, flightId, from, to, date, seq (file order)."""
    return read_table(spark, tables_dir, BOOKINGS)


def read_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passenger register: passengerId, firstName, lastName."""
    return read_table(spark, tables_dir, PASSENGERS)


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw delivered CSV lines: file, line_no, received_at, line."""
    return read_table(spark, tables_dir, FEED_LINES)
