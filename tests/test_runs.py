"""Run-length operators: hand-traced cases and a brute-force comparison of
the associative island fold."""

from __future__ import annotations

import random

import pytest

from contrail.operators.runs import first_seen_run, island_runs

# Origins in date order; each leg's destination is the next origin and the
# last leg is domestic. Expected (text procedure, dated itinerary).
CASES = [
    ("FR DE", 2, 2),
    ("UK", 0, 0),
    ("FR UK", 1, 1),
    ("UK FR", 2, 1),
    ("FR UK DE US", 3, 2),
    ("FR DE US UK CN", 3, 3),
    ("UK FR UK DE UK US", 4, 1),
    ("FR DE FR DE", 2, 2),
    ("fr uk de", 3, 3),
    ("FR UKR DE", 2, 3),
]


def _bookings(spark):
    rows = []
    seq = 0
    for pid, (origins, _, _) in enumerate(CASES, start=1):
        codes = origins.split(" ")
        for i, frm in enumerate(codes):
            to = codes[i + 1] if i + 1 < len(codes) else frm
            seq += 1
            rows.append((pid, 100 * pid + i, frm, to, f"2017-01-{i + 1:02d}", seq))
    return spark.createDataFrame(rows, "passengerId bigint, flightId bigint, from string, to string, date string, seq bigint")


def test_text_procedure_cases(spark):
    got = {r["passengerId"]: r["longestRun"] for r in first_seen_run(_bookings(spark), "UK").collect()}
    assert got == {i: c[1] for i, c in enumerate(CASES, start=1)}


def test_dated_itinerary_cases(spark):
    got = {r["passengerId"]: r["longestRun"] for r in island_runs(_bookings(spark), "UK").collect()}
    assert got == {i: c[2] for i, c in enumerate(CASES, start=1)}


def _brute(rows, home):
    """Plain Python: order, list codes, cut at home, most distinct per piece."""
    by = {}
    for pid, fid, frm, to, date, seq in rows:
        by.setdefault(pid, []).append(((date is not None, date or ""), (fid is not None, fid or 0), seq, frm, to))
    out = {}
    for pid, legs in by.items():
        legs.sort(key=lambda x: (x[0], x[1], x[2]))
        codes = [c for leg in legs for c in (leg[3], leg[4]) if c is not None]
        if not codes:
            continue
        best, piece = 0, set()
        for c in codes:
            if c == home:
                best, piece = max(best, len(piece)), set()
            else:
                piece.add(c)
        out[pid] = max(best, len(piece))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_island_fold_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    codes = ["UK", "FR", "DE", "US", "uk", "UKR", None]
    dates = ["2017-01-01", "2017-01-02", "2017-01-03", None]
    rows = []
    for seq in range(1, 400):
        rows.append(
            (
                rnd.randint(1, 12),
                rnd.choice([1, 2, 3, None]),
                rnd.choice(codes),
                rnd.choice(codes),
                rnd.choice(dates),
                seq,
            )
        )
    df = spark.createDataFrame(rows, "passengerId bigint, flightId bigint, from string, to string, date string, seq bigint")
    got = {r["passengerId"]: r["longestRun"] for r in island_runs(df, "UK").collect()}
    assert got == _brute(rows, "UK")
