"""Binding DataFrames to record types.

``conform`` selects the fields of a ``StructType`` by name with a lenient
cast each (text that does not fit becomes null), failing when a field is
missing - unlike ``DataFrame.to``, which refuses text-to-number casts and
fills a missing nullable column with nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

BOOKING = StructType(
    [
        StructField("passengerId", LongType()),
        StructField("flightId", LongType()),
        StructField("from", StringType()),
        StructField("to", StringType()),
        StructField("date", StringType()),
    ]
)
PASSENGER = StructType(
    [
        StructField("passengerId", LongType()),
        StructField("firstName", StringType()),
        StructField("lastName", StringType()),
    ]
)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` bound to ``schema`` by name: each field selected and cast with
    ``try_cast``; extra columns are dropped; a missing field is an error."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def join_nested(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join two tables keeping each side whole as a nested record: columns
    ``left`` and ``right`` hold structs of the two rows."""
    l_ = left.select(F.struct(*left.columns).alias("left"))
    r_ = right.select(F.struct(*right.columns).alias("right"))
    return l_.join(r_, l_["left"][on] == r_["right"][on], how)
