"""Column expressions: Java-style splitting, date and id parsing, CSV fields."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail.functions.dates import month_from_characters, month_from_split, readable_date
from contrail.functions.ids import parse_int64
from contrail.functions.text import java_split, name_key, strip_controls, token_count
from contrail.sources.feed import csv_fields


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, delim, expected",
    [
        ("UK FR", "UK", ["", " FR"]),
        ("FR UK", "UK", ["FR "]),
        ("UK", "UK", []),
        ("", "UK", [""]),
        ("FR DE", "UK", ["FR DE"]),
        ("UKUK", "UK", []),
        ("FR UKR DE", "UK", ["FR ", "R DE"]),
        ("a  ", " ", ["a"]),
        (" ", " ", []),
        ("a.b", ".", ["a", "b"]),
    ],
)
def test_java_split(spark, text, delim, expected):
    assert _one(spark, java_split(F.col("v"), delim), text) == expected


def test_token_count_of_empty_piece_is_one(spark):
    assert _one(spark, token_count(F.col("v")), "") == 1
    assert _one(spark, token_count(F.col("v")), " FR") == 2


@pytest.mark.parametrize(
    "date, chars, split",
    [
        ("2017-03-05", 3, 3),
        ("2017-3-05", None, 3),
        ("2017/03/05", 3, None),
        ("2017-13-01", 13, 13),
        ("05-03-2017", -2, 3),
        ("bad", None, None),
        ("2017-00-12", 0, 0),
        ("20170315", 31, None),
        (None, None, None),
    ],
)
def test_month_readers(spark, date, chars, split):
    assert _one(spark, month_from_characters(F.col("v")), date) == chars
    assert _one(spark, month_from_split(F.col("v")), date) == split


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2017-3-5", dt.date(2017, 3, 5)),
        ("2017-03-05", dt.date(2017, 3, 5)),
        ("2017-02-30", None),
        ("2017/03/05", None),
        ("TBA", None),
        ("2017-03-05\n", None),
        (None, None),
    ],
)
def test_readable_date(spark, text, expected):
    assert _one(spark, readable_date(F.col("v")), text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("007", 7),
        ("  7 ", 7),
        ("+12", 12),
        ("-3", -3),
        ("x", None),
        ("1.5", None),
        ("1e6", None),
        ("N/A", None),
        ("99999999999999999999", None),
        ("\t7", None),
        ("", None),
    ],
)
def test_parse_int64(spark, text, expected):
    assert _one(spark, parse_int64(F.col("v")), text) == expected


@pytest.mark.parametrize(
    "line, fields",
    [
        ("a,b,,c", ["a", "b", "", "c"]),
        ('1,"Ames, Jr.",x', ["1", "Ames, Jr.", "x"]),
        ('1,"O""Name",x', ["1", 'O"Name', "x"]),
        ('ab"c,d', ['ab"c', "d"]),
        ('"",x', ["", "x"]),
        (',"FR"', ["", "FR"]),
        ('1,"unclosed', None),
        ('1,"FR"x,2', None),
    ],
)
def test_csv_fields(spark, line, fields):
    assert _one(spark, csv_fields(F.col("v")), line) == fields


def test_strip_controls(spark):
    assert _one(spark, strip_controls(F.col("v")), "\t FR \r") == "FR"


def test_name_key_normalises_case_spacing_and_unicode(spark):
    # Made-up names: one composed, one decomposed accent.
    df = spark.createDataFrame(
        [("  José ", "GARCÍA  LÓPEZ"), ("josé", "garcía lópez")], "f string, l string"
    )
    keys = [r[0] for r in df.select(name_key("f", "l")).collect()]
    assert keys[0] == keys[1] == "josé garcía lópez"


def test_csv_fields_on_very_long_lines(spark):
    # Made-up junk of the kind a truncated or corrupted delivery contains.
    quoted = '"' + 'a""' * 20000 + '",x'
    assert _one(spark, csv_fields(F.col("v")), quoted) == ['a"' * 20000, "x"]
    junk = ('ab"c,"d' * 10000) + '"'
    assert _one(spark, csv_fields(F.col("v")), junk) is None
