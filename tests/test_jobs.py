"""The job runner writes each report the way its readers expect."""

from __future__ import annotations

import glob
import os
import tempfile

from contrail import jobs


def test_monthly_report_is_one_csv_with_header(spark, sf_small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    preview = jobs.run(spark, "flights_by_month", sf_small, out)
    files = glob.glob(os.path.join(out, "flights_by_month", "part-*.csv"))
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0] == "Month,numberOfFlights"
    assert len(lines) - 1 == len(preview) or len(preview) == 20


def test_run_report_is_ordered_with_comma_space_header(spark, sf_small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.run(spark, "longest_run", sf_small, out)
    files = glob.glob(os.path.join(out, "longest_run", "part-*"))
    lines = [line for f in files for line in open(f).read().splitlines()]
    assert lines[0] == "Passenger ID, Longest Run"
    runs = [int(line.split(", ")[1]) for line in lines[1:]]
    assert len(runs) == 100 and runs == sorted(runs, reverse=True)


def test_pair_report_labels(spark, sf_small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.run(spark, "repeat_bookings", sf_small, out)
    files = glob.glob(os.path.join(out, "repeat_bookings", "part-*.csv"))
    assert open(files[0]).readline().strip() == "Passenger 1 ID,Number of flights together"
