"""CSV sinks for the reports.

* ``write_csv_single`` - overwrite a folder with one CSV part file and a
  header, its rows sorted within the one partition if an order is given.
* ``write_csv``        - overwrite a folder with one CSV file per partition.
* ``write_report``     - an ordered report in one file whose header and
  fields are separated by a comma and a space.
* ``preview``          - the first n rows, for printing.

Column labels can be replaced on write (``labels``), e.g. ``Passenger 1 ID``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _labelled(df: DataFrame, labels: Sequence[str] | None) -> DataFrame:
    return df.toDF(*labels) if labels else df


def write_csv_single(
    df: DataFrame, path: str, labels: Sequence[str] | None = None, order: Sequence[Column] = ()
) -> None:
    """One CSV file with a header, sorted by ``order``; the folder is overwritten."""
    out = df.repartition(1)
    out = _labelled(out.sortWithinPartitions(*order) if order else out, labels)
    out.write.mode("overwrite").option("header", True).csv(path)


def write_csv(df: DataFrame, path: str, labels: Sequence[str] | None = None) -> None:
    """One CSV file per partition with a header; the folder is overwritten."""
    _labelled(df, labels).write.mode("overwrite").option("header", True).csv(path)


def write_report(df: DataFrame, path: str, labels: Sequence[str], order: Sequence[Column]) -> None:
    """An ordered report in one file: a header line, then one line per row in
    ``order``, fields separated by ', ' (the CSV writer takes one-character
    separators only, so lines are formatted as text).

    Rows are numbered in ``order`` (the header is number 0) and sorted by that
    number within the one partition that is written; meant for bounded reports such
    as a top 100."""
    spark = df.sparkSession
    head = spark.createDataFrame([(0, ", ".join(labels))], "_r long, value string")
    text = F.concat_ws(", ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    body = df.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("_r"), text.alias("value"))
    head.unionByName(body).repartition(1).sortWithinPartitions("_r").select("value").write.mode("overwrite").text(path)


def preview(df: DataFrame, n: int = 20) -> list:
    """The first n rows (for printing a report's head)."""
    return df.limit(n).collect()
