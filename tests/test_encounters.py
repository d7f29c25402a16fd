"""Contact tracing and near names against plain versions, and names as of a booking. All
rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from contrail.operators.edit_distance import candidates, near_texts
from contrail.plans.encounters import contact_chains
from contrail.plans.feed import ingest_feed_bookings
from contrail.plans.register import name_misspellings, names_at_booking

BOOKINGS = "passengerId long, flightId long, `from` string, `to` string, date string, seq long"


@pytest.mark.parametrize("seed", [1, 2])
def test_contacts_equal_a_walk_day_by_day(spark, seed):
    r = random.Random(seed)
    day = {f: dt.date(2017, 1, 1) + dt.timedelta(r.randrange(40)) for f in range(60)}
    day[0] = dt.date(2017, 1, 1)
    aboard = {f: set(r.sample([1000, *range(90)], 3)) for f in day}
    rows = [(p, f, "UK", "FR", str(d), i) for i, (f, d) in enumerate(day.items()) for p in [*aboard[f], *aboard[f]]]
    rows += [(None, 0, "UK", "FR", "2017-01-01", 900), (5, None, "UK", "FR", "2017-01-01", 901), (6, 99, "UK", "FR", "TBA", 902)]
    table = spark.createDataFrame(rows, BOOKINGS)
    for start in (min(day.values()), dt.date(2017, 1, 9)):
        reached: dict[int, tuple] = {}
        for d in sorted(set(day.values())):
            now = {}
            for f in sorted(f for f in day if day[f] == d and d >= start):
                if d == start or any(p in reached for p in aboard[f]):
                    for p in aboard[f] - {1000}:
                        now.setdefault(p, (d, f))
            reached = now | reached
            reached.pop(1000, None)
        found = contact_chains(table, None if start == min(day.values()) else start).collect()
        assert {x["passengerId"]: (x["reached_on"], x["flightId"]) for x in found} == reached
    assert contact_chains(table.limit(0)).collect() == []


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_texts_equal_a_comparison_of_all_pairs(spark):
    r = random.Random(4)
    texts = {"", "a", "é", "ab", "abc", "x" * 400, "x" * 402, "x" * 200 + "y" + "x" * 199}
    while len(texts) < 400:
        t = r.choice(sorted(texts)) if r.random() < 0.7 else "".join(r.choices("abé", k=r.randrange(12)))
        for _ in range(r.randrange(3)):
            i = r.randrange(len(t) + 1)
            t = t[:i] + r.choice(["", "a", "b", "é"]) + t[i + r.randrange(2) :]
        texts.add(t)
    found = near_texts(spark.createDataFrame([(t,) for t in texts], "name string"), "name").collect()
    pairs = [(a, b, edits(a, b)) for a in texts for b in texts if a < b and abs(len(a) - len(b)) < 3]
    assert sorted(map(tuple, found)) == sorted(p for p in pairs if p[2] < 3)


def test_near_texts_of_every_length_meet_once(spark, monkeypatch):
    monkeypatch.setattr("contrail.operators.edit_distance.SHORT", 6)
    r = random.Random(5)
    texts = {"".join(r.choices("ab", k=k)) for k in range(11) for _ in range(12)}
    found = near_texts(spark.createDataFrame([(t,) for t in texts], "name string"), "name").collect()
    pairs = [(a, b, edits(a, b)) for a in texts for b in texts if a < b]
    assert sorted(map(tuple, found)) == sorted(p for p in pairs if p[2] < 3)


def test_names_that_share_a_part_do_not_meet(spark):
    r = random.Random(6)
    names = {"maria " + "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(300)} | {"mario lopez", "maria lopes"}
    met = candidates(spark.createDataFrame([(n,) for n in names], "name string"), "name").collect()
    assert [set(pair) for pair in met] == [{"mario lopez", "maria lopes"}]


def test_misspelt_names_of_one_passenger(spark):
    rows = [(1, "Ana ", "LOPEZ"), (1, "Anna", "Lopez"), (2, "ana", "lopez"), (3, "Zoé", None), (4, "Zoé", "A"), (None, "Ana", "Lope")]
    found = name_misspellings(spark.createDataFrame(rows, "passengerId long, firstName string, lastName string")).collect()
    assert sorted(map(tuple, found)) == [("ana lopez", "anna lopez", 1, 1), ("zoé ", "zoé a", 1, 0)]


def test_names_as_known_when_the_booking_arrived(spark, sf_small):
    feed = spark.read.parquet(f"{sf_small}/feed_lines.parquet")
    passengers = spark.read.parquet(f"{sf_small}/passengers.parquet")
    header, when = "inbound/2030-01-0{}/{}-{}.csv", "2030-01-0{} 00:00:00"
    flights, names = "passengerId,flightId,from,to,date", "passengerId,firstName,lastName"
    lines = [
        (1, "flightData", 1, [flights, "77,1,UK,FR,2030-02-01", "78,1,UK,FR,2030-02-01"]),
        (2, "passengers", 1, [names, "77,Old,Name", "77,New,"]),
        (2, "passengers", 0, [names, "77,Other,File"]),
        (2, "flightData", 2, [flights, "77,1,UK,FR,2030-02-01", "77,1,UK,FR,2030-02-01", "79,1,UK,FR,2030-02-01"]),
        (3, "passengers", 2, [names, "77,Later,Still"]),
    ]
    rows = [(header.format(d, kind, n), i, when.format(d), t) for d, kind, n, text in lines for i, t in enumerate(text, 1)]
    made = spark.createDataFrame(rows, "file string, line_no long, at string, line string")
    made = made.select("file", "line_no", F.to_timestamp("at").alias("received_at"), "line")
    register = spark.createDataFrame([(77, "Z", None), (77, "Z", "A"), (78, None, "B")], "passengerId long, firstName string, lastName string")
    found = sorted(tuple(x)[1:] for x in names_at_booking(made, register).collect())
    assert found == [(2, 77, "New", None, "correction"), (2, 77, "Z", "A", "register"), (3, 77, "New", None, "correction"), (3, 78, None, "B", "register"), (4, 79, None, None, "none")]
    assert names_at_booking(feed, passengers).count() == ingest_feed_bookings(feed).count()
