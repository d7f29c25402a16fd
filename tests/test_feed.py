"""Delivered-file parsing, validation, audit, ingest and register upserts on
a small made-up feed that holds every kind of defect."""

from __future__ import annotations

import datetime as dt

import pytest

from contrail.plans import feed
from contrail.sources import feed as fd

T1 = dt.datetime(2018, 1, 1, 10, 0, 0)
T2 = dt.datetime(2018, 2, 1, 10, 0, 0)

# Made-up delivered files for the test.
FILES = {
    ("inbound/2018-01-01/flightData-1.csv", T1): [
        "passengerId,flightId,from,to,date\r",
        "1,100,UK,FR,2018-01-05\r",
        "007,100,\tfr ,de,2018-01-05\r",
        "x,100,UK,FR,2018-01-05\r",
        "2,100,,FR,2018-01-05\r",
        "3,100,UK,FR,2018-1-5\r",
        "\r",
        '4,100,"UK",FR,2018-01-05\r',
        '5,100,"UK,FR,2018-01-05\r',
        "6,100,UK,FR\r",
        "1,100,UK,FR,2018-01-05\r",
    ],
    ("inbound/2018-02-01/flightData-2.csv", T2): [
        "flightId,passengerId,date,from,to,channel",
        '200,8,2018-02-03,US,UK,"web, mobile"',
        "200,9,2018-02-03,US,UK,",
    ],
    ("inbound/2018-01-01/passengers-1.csv", T1): [
        "passengerId,firstName,lastName",
        '1,Ada,"Ames, Jr."',
        "50,New,Person",
        "1,Old,Name",
    ],
    ("inbound/2018-02-01/passengers-2.csv", T2): [
        "passengerId,firstName,lastName",
        '1,Ada,"O""Ames"',
        "bad,No,Id",
    ],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = []
    for (name, received), content in FILES.items():
        for i, text in enumerate(content, start=1):
            rows.append((name, i, received, text))
    return spark.createDataFrame(rows, "file string, line_no bigint, received_at timestamp, line string")


def test_scan_flights_binds_by_header_and_types_ids(lines):
    got = {(r["file"][-5], r["line_no"]): tuple(r)[2:] for r in fd.scan_flights(lines).collect()}
    assert got[("1", 2)] == (1, 100, "UK", "FR", "2018-01-05")
    assert got[("1", 3)] == (7, 100, "\tfr ", "de", "2018-01-05")
    assert got[("1", 4)] == (None, 100, "UK", "FR", "2018-01-05")
    assert got[("1", 8)] == (4, 100, "UK", "FR", "2018-01-05")
    assert got[("1", 9)] == (None, None, None, None, None)
    assert got[("1", 10)] == (6, 100, "UK", "FR", None)
    assert got[("2", 2)] == (8, 200, "US", "UK", "2018-02-03")
    assert ("1", 7) not in got


def test_scan_strings_keep_text(lines):
    got = {(r["file"][-5], r["line_no"]): r["passengerId"] for r in fd.scan_flight_strings(lines).collect()}
    assert got[("1", 3)] == "007"


def test_positional_scan_ignores_quotes_and_trims(lines):
    got = {(r["file"][-5], r["line_no"]): tuple(r)[2:] for r in fd.scan_positional(lines).collect()}
    assert got[("1", 3)] == ("007", "100", "fr", "de", "2018-01-05")
    assert got[("1", 8)] == ("4", "100", '"UK"', "FR", "2018-01-05")
    assert got[("2", 2)] == ("200", "8", "2018-02-03", "US", "UK")


def test_quarantine_reasons(lines):
    got = {(r["file"][-5], r["line_no"]): r["reason"] for r in feed.quarantine_bad_feed_rows(lines).collect()}
    assert got == {
        ("1", 4): "bad_id",
        ("1", 5): "bad_route",
        ("1", 6): "bad_date",
        ("1", 9): "malformed",
        ("1", 10): "malformed",
        ("2", 3): "bad_id",
    }


def test_audit_balances(lines):
    audit = {r["file"]: r for r in feed.feed_file_audit(lines).collect()}
    first = audit["inbound/2018-01-01/flightData-1.csv"]
    assert (first["lines"], first["empty_lines"], first["data_lines"]) == (11, 1, 9)
    assert (first["valid_rows"], first["rejected_rows"], first["repeated_lines"]) == (4, 5, 1)
    for r in audit.values():
        assert r["valid_rows"] + r["rejected_rows"] == r["data_lines"]


def test_ingest_normalises_codes_and_dates(lines):
    got = {(r["file"][-5], r["line_no"]): r for r in feed.ingest_feed_bookings(lines).collect()}
    assert got[("1", 3)]["from"] == "FR" and got[("1", 3)]["to"] == "DE"
    assert got[("1", 3)]["date"] == dt.date(2018, 1, 5)
    assert len(got) == 6


def test_register_upsert_takes_newest_correction(spark, lines):
    register = spark.createDataFrame(
        [(1, "Ada", "Ames"), (1, "Ada", "Ames"), (2, "Bo", "Berg"), (None, "No", "Body")],
        "passengerId bigint, firstName string, lastName string",
    )
    got = sorted(feed.passenger_upsert(register, lines).collect(), key=lambda r: (r[0] is None, r[0] or 0))
    assert [tuple(r) for r in got] == [
        (1, "Ada", 'O"Ames'),
        (1, "Ada", 'O"Ames'),
        (2, "Bo", "Berg"),
        (50, "New", "Person"),
        (None, "No", "Body"),
    ]
