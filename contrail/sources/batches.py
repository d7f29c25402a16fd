"""Tables that grow batch by batch, each batch seen whole or not at all.

A batch writes all its tables into one folder with a hidden name, which is then
renamed to ``<base>/batch=<number>``. Readers and streams look at renamed folders
only. A batch that is already there is not made again, so a load or a stream may
repeat its last batch after a crash. The file system must rename folders
atomically, and one writer at a time adds to a base.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it names it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def _names(spark: SparkSession, base: str, prefix: str) -> list[str]:
    files, folder = _located(spark, base)
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def published(spark: SparkSession, base: str) -> list[int]:
    """The numbers of the batches that are complete."""
    return sorted(int(number) for number in _names(spark, base, "batch="))


def claim(spark: SparkSession, base: str, writer: str) -> None:
    """Reserve ``base`` for one writer. Another writer would count its batches
    from 0 again and find them done, so it gets an error."""
    owners = _names(spark, base, "_writer-")
    if owners == [writer]:
        return
    if owners or published(spark, base):
        raise ValueError(f"{base} holds the batches of another writer: keep its checkpoint, or name a new folder")
    files, mark = _located(spark, f"{base}/_writer-{writer}")
    files.mkdirs(mark)


def publish(spark: SparkSession, base: str, number: int, make: Callable[[], dict[str, DataFrame]]) -> None:
    """Add the tables that ``make`` returns as batch ``number``, unless it is there."""
    files, target = _located(spark, f"{base}/batch={number}")
    if files.exists(target):
        return
    hidden = f"{base}/_writing-{uuid.uuid4().hex}"
    for name, table in make().items():
        table.write.parquet(f"{hidden}/{name}")
    if not files.rename(_located(spark, hidden)[1], target):
        raise OSError(f"could not publish {target}")


def read_batches(spark: SparkSession, base: str, table: str, schema: str, numbers: list[int] | None = None) -> DataFrame:
    """The rows of all complete batches, or of those in ``numbers``."""
    if numbers is None:
        paths = [f"{base}/batch=*/{table}"] if published(spark, base) else []
    else:
        paths = [f"{base}/batch={number}/{table}" for number in numbers]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_latest(spark: SparkSession, base: str, table: str, schema: str) -> DataFrame:
    """For tables that every batch writes whole: those of the last batch."""
    return read_batches(spark, base, table, schema, published(spark, base)[-1:])


def stream_batches(spark: SparkSession, base: str, table: str, schema: str) -> DataFrame:
    """The rows of complete batches as a stream; the first must be there."""
    return spark.readStream.schema(schema).parquet(f"{base}/batch=*/{table}")
