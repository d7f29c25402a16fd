"""Cutting the lineage of iterative jobs, and tables kept between steps.

Iterative jobs (graph propagation, PageRank) build a new DataFrame from the
previous one each round. Without a cut, the plan and the recomputation chain
after a lost executor grow with every round, so rounds are written to the
session's shared checkpoint folder (``spark.checkpoint.dir``). Only a local
session may do without one; it gets a new folder of its own.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from contrail.session import work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder and read back:
    later steps reuse it, survive lost executors, and plan with its true size."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RoundKeeper:
    """Materialises the tables of an iterative job."""

    def __init__(self, spark: SparkSession):
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(work_dir(spark, "rounds"))
        self._previous: DataFrame | None = None

    def keep(self, df: DataFrame, cut: bool = True) -> DataFrame:
        """Materialise ``df``. With ``cut`` it is written to the checkpoint folder
        and its lineage ends. Otherwise it is persisted, keeps its lineage back to
        the last cut, and is released once the next table is kept, which may
        therefore depend on it but nothing later."""
        if cut:
            kept = df.checkpoint(eager=True)
        else:
            kept = df.persist(StorageLevel.MEMORY_AND_DISK)
            kept.count()
        if self._previous is not None:
            self._previous.unpersist()
        self._previous = None if cut else kept
        return kept
