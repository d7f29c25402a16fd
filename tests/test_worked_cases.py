"""Reports over a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from contrail.plans import feed, flyers, itineraries, quality

COLUMNS = "passengerId long, flightId long, `from` string, `to` string, date string, seq long"


def _day(month, day, year=2018):
    return dt.date(year, month, day)


def _rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


@pytest.fixture(scope="module")
def legs(spark):
    return spark.createDataFrame(
        [
            (1, 10, "UK", "FR", "2018-01-01", 1),
            (1, 10, "ZZ", "ZZ", "2018-01-02", 2),  # A later row of the same flight does not count.
            (1, 11, "FR", "DE", "2018-1-8", 3),  # Seven days on: the same trip.
            (1, 12, "DE", "UK", "2018-01-16", 4),  # Eight days on: a new trip.
            (1, 13, "UK", "SE", "2018-02-30", 5),  # No such day.
            (2, 20, "FR", "DE", "2018-03-01", 6),
            (2, 21, "de", "UK", "2018-03-02", 7),  # Another code: a new trip.
            (3, 30, "UK", "FR", "2018-05-05", 8),
            (4, None, "UK", "FR", "2018-05-05", 9),
            (None, 31, "UK", "FR", "2018-05-05", 10),
        ],
        COLUMNS,
    )


def test_trips_end_at_a_gap_or_another_country(legs):
    assert _rows(itineraries.passenger_trips(legs)) == [
        (1, 1, _day(1, 1), _day(1, 8), 2, "UK", "DE"),
        (1, 2, _day(1, 16), _day(1, 16), 1, "DE", "UK"),
        (2, 1, _day(3, 1), _day(3, 1), 1, "FR", "DE"),
        (2, 2, _day(3, 2), _day(3, 2), 1, "de", "UK"),
        (3, 1, _day(5, 5), _day(5, 5), 1, "UK", "FR"),
    ]


def test_next_destination_is_the_most_common_next_stop(legs):
    # Next stops: France to Germany once, Germany to the UK twice, none from the UK.
    assert _rows(itineraries.next_destination(legs)) == [
        (1, "UK", None, None),
        (2, "UK", None, None),
        (3, "FR", "DE", 1),
    ]


def test_cohorts_count_members_that_fly_again(spark):
    rows = [(1, "2017-12-31"), (1, "2018-02-01"), (1, "2018-02-09"), (2, "2017-12-1"), (3, "2018-02-02"), (3, "TBA"), (None, "2018-02-02")]
    table = spark.createDataFrame([(p, 1, "UK", "FR", d, i) for i, (p, d) in enumerate(rows)], COLUMNS)
    assert _rows(flyers.first_flight_cohorts(table)) == [(2017, 12, 0, 2), (2017, 12, 2, 1), (2018, 2, 0, 1)]


def test_conflicts_compare_exact_text_and_nulls(spark):
    rows = [(1, "UK", "b"), (1, "UK", "a"), (1, None, "a"), (1, None, "b"), (2, "UK", "a"), (2, "UK", "a"), (3, "UK", None), (3, "uk", None), (None, "a", "a"), (None, "b", "b")]
    table = spark.createDataFrame([(9, f, c, "FR", d, i) for i, (f, c, d) in enumerate(rows)], COLUMNS)
    assert _rows(quality.flight_route_conflicts(table)) == [(1, 4, 4, "a"), (3, 2, 2, None)]


def test_clean_bookings_merge_rows_that_mean_the_same(spark):
    rows = [(1, 1, "\tuk ", "FR", "2018-1-02", 7), (1, 1, "UK", "fr", "2018-01-02", 5), (1, 1, "GBR", "FR", "soon", 6), (1, 1, None, "FR", "later", 8), (None, 1, "UK", "FR", "2018-01-02", 9)]
    table = spark.createDataFrame(rows, COLUMNS)
    assert _rows(quality.bookings_clean(table)) == [
        (1, 1, "GBR", "FR", None, 6, 1),
        (1, 1, "UK", "FR", _day(1, 2), 5, 2),
        (1, 1, None, "FR", None, 8, 1),
    ]


@pytest.fixture(scope="module")
def delivered(spark):
    flights = ["date,passengerId,flightId,from,to", "2018-01-01, 1 ,5,UK,FR\r", '2018-01-02,"1",5,"FR",DE', "", "2018/02/03,2,5,DE,UK", '"2018-02-03,2,6,DE,UK', "x,007,5,SE,UK"]
    more = ["passengerId,flightId,from,to,date"] + [f"{p},{f},UK,FR,2018-03-01" for p in ("1", "2", "7") for f in (5, 6, 7, 8)]
    people = ["passengerId,firstName,lastName", "1,Ann,", '1," ""B""",C', "2,Dee,E", "x,F,G", "7,Eve,H"]
    files = {"in/flightData-1.csv": flights, "in/flightData-2.csv": more, "in/passengers-1.csv": people}
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file string, line_no long, line string").selectExpr("*", "timestamp '2018-05-01' AS received_at")


def test_months_of_delivered_files(delivered):
    # Characters 6 and 7 of the date; the unclosed quote and 'x' give no month.
    assert [tuple(r) for r in feed.flights_by_month_csv(delivered).collect()] == [(None, 2), (1, 2), (2, 1), (3, 12)]


def test_frequent_flyers_of_delivered_files(delivered):
    assert [tuple(r) for r in feed.frequent_flyers_csv(delivered, limit=3).collect()] == [
        (1, 6, ' "B"', "C"),
        (1, 6, "Ann", None),
        (2, 5, "Dee", "E"),
    ]


def test_pairs_of_delivered_files_keep_ids_as_text(delivered):
    assert _rows(feed.flights_together_csv(delivered)) == [("1", "2", 4), ("1", "7", 4), ("2", "7", 4)]


def test_longest_runs_of_delivered_files(spark):
    origins = [("7", "FR"), ("7", " UK "), ("7", "DE"), ("7", "FR"), ("7", "SE"), ("007", "UK"), ("x", "FR"), ("8", ""), ("9", '"a')]
    lines = ["any,header", *[f"{p},1,{code},FR,TBA" for p, code in origins]]
    rows = [("in/flightData-1.csv", i, dt.datetime(2018, 5, 1), line) for i, line in enumerate(lines, 1)]
    table = spark.createDataFrame(rows, "file string, line_no long, received_at timestamp, line string")
    # 'FR UK DE SE' is cut into 'FR ' and ' DE SE'; the latter has an empty piece before its first space.
    # Text without 'UK' is one piece; no text at all counts as one empty piece.
    assert [tuple(r) for r in feed.longest_run_csv(table).collect()] == [(7, 3), (8, 1), (9, 1), (7, 0)]
