"""Schema binding, nested joins and array filters."""

from __future__ import annotations

import pytest

from contrail.functions.schema import BOOKING, PASSENGER, conform, join_nested


def test_conform_casts_leniently_and_drops_extras(spark):
    df = spark.createDataFrame(
        [(" 007", "x", "UK", "FR", "2017-01-01", "web"), ("1.5", "99999999999999999999", None, "DE", None, None)],
        "passengerId string, flightId string, from string, to string, date string, channel string",
    )
    rows = [tuple(r) for r in conform(df, BOOKING).collect()]
    assert rows == [(7, None, "UK", "FR", "2017-01-01"), (None, None, None, "DE", None)]


def test_conform_binds_by_name_and_rejects_missing(spark):
    df = spark.createDataFrame([("Ada", "1", "Ames")], "firstName string, passengerId string, lastName string")
    assert [tuple(r) for r in conform(df, PASSENGER).collect()] == [(1, "Ada", "Ames")]
    with pytest.raises(ValueError):
        conform(df.drop("lastName"), PASSENGER)


def test_join_nested_keeps_both_rows(spark):
    a = spark.createDataFrame([(1, 3)], "passengerId bigint, n bigint")
    b = spark.createDataFrame([(1, "Ada"), (2, "Bo")], "passengerId bigint, firstName string")
    row = join_nested(a, b, "passengerId").first()
    assert row["left"]["n"] == 3 and row["right"]["firstName"] == "Ada"
