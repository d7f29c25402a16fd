"""The classic reports on a small hand-built booking set.

Passengers 1, 2, 3, 5 and 10 are registered; 5 never flies and 99 flies
without being registered. Each flight line expands into one booking per id.
"""

from __future__ import annotations

import datetime as dt

import pytest

from contrail.plans import cotravel, flyers, itineraries, traffic

FLIGHTS = [
    (100, "UK", "FR", "2017-01-05", [1, 2, 3, 10, 99]),
    (101, "FR", "DE", "2017-01-20", [99, 10, 3, 2, 1]),
    (102, "DE", "US", "2017-02-10", [1, 2, 3, 10, 99]),
    (103, "US", "UK", "2017-03-01", [10, 2, 1, 99]),
    (104, "US", "JP", "2017-12-31", [3, 3, 3, 3]),
    (105, "UK", "CN", "2018-01-15", [1, 2]),
]
PASSENGERS = [(1, "Ada", "Ames"), (2, "Bo", "Berg"), (3, "Cy", "Cruz"), (5, "Ed", "Eng"), (10, "Di", "Dahl")]


@pytest.fixture(scope="module")
def tables(spark):
    rows, seq = [], 0
    for fid, frm, to, date, ids in FLIGHTS:
        for pid in ids:
            seq += 1
            rows.append((pid, fid, frm, to, date, seq))
    bookings = spark.createDataFrame(
        rows, "passengerId bigint, flightId bigint, from string, to string, date string, seq bigint"
    )
    passengers = spark.createDataFrame(PASSENGERS, "passengerId bigint, firstName string, lastName string")
    return bookings, passengers


def test_monthly_counts(tables):
    b, _ = tables
    expected = [(1, 12), (2, 5), (3, 4), (12, 4)]
    assert [tuple(r) for r in traffic.flights_by_month(b).collect()] == expected
    assert [tuple(r) for r in traffic.flights_by_month_split(b).collect()] == expected


def test_frequent_flyers(tables):
    b, p = tables
    got = [tuple(r) for r in flyers.frequent_flyers(b, p).collect()]
    assert got == [(3, 7, "Cy", "Cruz"), (1, 5, "Ada", "Ames"), (2, 5, "Bo", "Berg"), (10, 4, "Di", "Dahl")]


def test_longest_runs(tables):
    b, _ = tables
    text = {r[0]: r[1] for r in itineraries.longest_run(b).collect()}
    assert text == {1: 4, 2: 4, 3: 4, 10: 4, 99: 4}
    dated = [tuple(r) for r in itineraries.longest_run_itinerary(b).collect()]
    assert dated == [(3, 4), (1, 3), (2, 3), (10, 3), (99, 3)]


def test_pairs(tables):
    b, p = tables
    assert sorted(tuple(r) for r in cotravel.flights_together(b, p).collect()) == [(1, 2, 5), (1, 10, 4), (2, 10, 4)]
    flown = sorted(tuple(r) for r in cotravel.flown_together(b, p).collect())
    assert flown == [
        (1, 2, 5, dt.date(2017, 1, 5), dt.date(2018, 1, 15)),
        (1, 10, 4, dt.date(2017, 1, 5), dt.date(2017, 3, 1)),
        (2, 10, 4, dt.date(2017, 1, 5), dt.date(2017, 3, 1)),
    ]
    detail = cotravel.flown_together_detail(b, p).collect()
    assert len(detail) == 13


def test_repeat_bookings(tables):
    b, p = tables
    assert [tuple(r) for r in flyers.repeat_bookings(b, p).collect()] == [(3, 1)]


def test_pairs_do_not_depend_on_row_order_or_repeats(tables):
    b, p = tables
    base = sorted(tuple(r) for r in cotravel.flights_together(b, p).collect())
    shuffled = b.unionAll(b).repartition(7)
    assert sorted(tuple(r) for r in cotravel.flights_together(shuffled, p.unionAll(p)).collect()) == base
