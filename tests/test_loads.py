"""Loading delivered files, and batches that are published whole or not at all. All
rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from contrail import loads
from contrail.session import work_dir
from contrail.sources.batches import publish, published, read_batches

FLIGHTS_1, FLIGHTS_2, NAMES_1, NAMES_2 = (
    "in/1/flightData-a.csv",
    "in/2/flightData-b.csv",
    "in/2/passengers-b.csv",
    "in/1/passengers-a.csv",
)
FILES = {
    FLIGHTS_1: (1, ["passengerId,flightId,from,to,date", "1,7,uk,FR,2018-01-02", "x,7,UK,FR,2018-01-02", "1,7,uk,FR,2018-01-02"]),
    FLIGHTS_2: (2, ["flightId,passengerId,from,to,date", "8,2, FR,DE,2018-02-03", "8,2,,DE,2018-02-03"]),
    NAMES_1: (2, ["passengerId,firstName,lastName", "1,New,Name"]),
    NAMES_2: (1, ["passengerId,firstName,lastName", "1,Old,Name", "3,Third,"]),
}


def _feed(spark, names):
    rows = [
        (name, number, dt.datetime(2018, 1, FILES[name][0]), line)
        for name in names
        for number, line in enumerate(FILES[name][1], 1)
    ]
    return spark.createDataFrame(rows, "file string, line_no long, received_at timestamp, line string")


@pytest.fixture
def tables(spark):
    bookings = spark.createDataFrame([(9, 1, "UK", "FR", "TBA", 4)], loads.BOOKING_SCHEMA)
    passengers = spark.createDataFrame([(1, "A", "B"), (None, "C", "D")], loads.REGISTER_SCHEMA)
    return bookings, passengers


def _rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


@pytest.mark.parametrize("runs", [[[*FILES]], [[FLIGHTS_1, NAMES_1], [*FILES], [*FILES]]])
def test_loads_add_every_file_once(spark, tables, runs):
    bookings, passengers = tables
    store = work_dir(spark, "store")
    for names in runs:
        loads.load_deliveries(_feed(spark, names), bookings, passengers, store)
    assert _rows(loads.stored_bookings(bookings, store)) == [
        (1, 7, "UK", "FR", "2018-01-02", 5),
        (1, 7, "UK", "FR", "2018-01-02", 6),
        (2, 8, "FR", "DE", "2018-02-03", 7),
        (9, 1, "UK", "FR", "TBA", 4),
    ]
    # The older correction of passenger 1 does not undo the newer one.
    assert _rows(loads.stored_register(passengers, store)) == [(1, "New", "Name"), (3, "Third", None), (None, "C", "D")]
    rejected = read_batches(spark, store, "quarantine", loads.QUARANTINE_SCHEMA).select("file", "line_no", "reason")
    assert _rows(rejected) == [(FLIGHTS_1, 3, "bad_id"), (FLIGHTS_2, 3, "bad_route")]
    audit = read_batches(spark, store, "audit", loads.AUDIT_SCHEMA)
    assert _rows(audit.select("file", "valid_rows")) == [(FLIGHTS_1, 2), (NAMES_2, 2), (FLIGHTS_2, 1), (NAMES_1, 1)]


def test_rows_are_numbered_across_stretches(spark, tables):
    rows = spark.range(50).selectExpr("timestamp '2018-01-01' AS received_at", "'f' || id % 2 AS file", "id AS line_no")
    found = loads.numbered(rows, 10, lines_per_stretch=7).orderBy("file", "line_no").select("seq").collect()
    assert [row["seq"] for row in found] == list(range(11, 61))


def test_a_batch_that_breaks_off_is_not_seen(spark):
    base = work_dir(spark, "batches")
    good = spark.range(3)

    def broken():
        return {"rows": good, "more": good.selectExpr("raise_error('stop') AS id")}

    with pytest.raises(Exception, match="stop"):
        publish(spark, base, 0, broken)
    assert published(spark, base) == []
    assert read_batches(spark, base, "rows", "id long").count() == 0
    for _ in range(2):
        publish(spark, base, 0, lambda: {"rows": good, "more": good})
    assert read_batches(spark, base, "rows", "id long").count() == 3
