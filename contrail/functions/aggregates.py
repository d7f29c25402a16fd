"""Aggregate expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_count() -> Column:
    """Number of rows in the group (``count(*)``)."""
    return F.count(F.lit(1))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` shuffled by ``keys`` into as many partitions as the session's shuffles
    have. For counting by keys that are nearly all distinct: counting before the shuffle
    would hold a table of almost every row and shrink nothing. The number is given, so
    adaptive execution merges none of the partitions and each task counts a small share."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
