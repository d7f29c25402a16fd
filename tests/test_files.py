"""Reading delivered files from a folder gives the same rows as parsing the
same lines held as rows."""

from __future__ import annotations

import os
import tempfile

from contrail.sources import feed as fd
from contrail.sources import files
from contrail.sources.tables import read_feed_lines
from pyspark.sql import functions as F


def _write_files(spark, tables_dir):
    """Write each delivered file of the table back out as a real file."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = read_feed_lines(spark, tables_dir)
    names = [r[0] for r in feed.select("file").distinct().collect()]
    for name in names:
        lines = [r[0] for r in feed.where(F.col("file") == name).orderBy("line_no").select("line").collect()]
        target = os.path.join(out, name.replace("/", "_"))
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    return out, feed


def _by_line(df, cols):
    return sorted(
        ((os.path.basename(r["file"]).split("_")[-1], r["line_no"], *[r[c] for c in cols]) for r in df.collect()),
        key=repr,
    )


def test_file_readers_match_feed_parsers(spark, sf_small):
    folder, feed = _write_files(spark, sf_small)
    flights_dir = os.path.join(folder, "*flightData*")
    cols = ["passengerId", "flightId", "from", "to", "date"]
    from_files = files.read_flights_csv(spark, flights_dir)
    from_rows = fd.scan_flights(feed)
    assert _by_line(from_files, cols) == _by_line(from_rows, cols)
    assert _by_line(files.read_ordered_csv(spark, flights_dir), cols) == _by_line(fd.scan_positional(feed), cols)
    passengers_dir = os.path.join(folder, "*passengers*")
    pcols = ["passengerId", "firstName", "lastName"]
    assert _by_line(files.read_passengers_csv(spark, passengers_dir), pcols) == _by_line(fd.scan_passengers(feed), pcols)


def test_line_numbers_are_exact_across_blocks(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "big.csv"), "w") as fh:
        fh.write("passengerId,flightId,from,to,date\n")
        for i in range(20000):
            fh.write(f"{i},{i % 7},UK,FR,2017-01-01\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = files.read_delivered_files(spark, folder).select("line_no", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_no = {r["line_no"]: r["line"] for r in rows}
    assert len(by_no) == 20001
    assert by_no[1].startswith("passengerId")
    assert all(by_no[i + 2].startswith(f"{i},") for i in range(20000))
