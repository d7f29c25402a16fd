"""Command-line jobs.

    python -m contrail.jobs report NAME TABLES OUTPUT    one report over a table folder
    python -m contrail.jobs csv FLIGHTS PASSENGERS OUTPUT    the five main reports over CSV files
    python -m contrail.jobs load DELIVERED TABLES STORE    load delivered CSV files

Reports take ``--home``, ``--limit`` and ``--more-than`` where they use them. Each is
computed once, then written the way its readers expect: the monthly and pair reports
as one CSV file with a header, the frequent flyers as CSV part files, the longest runs
as one ordered ', '-separated file, all others as Parquet. Its first rows are printed.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from contrail import queries
from contrail.loads import load_deliveries
from contrail.operators.lineage import written
from contrail.plans import cotravel
from contrail.plans import feed as fp
from contrail.sources import feed as fd
from contrail.sources import sinks
from contrail.sources.files import read_delivered_files
from contrail.sources.tables import read_bookings, read_passengers


class Layout(NamedTuple):
    """How a report is written: the kind of file, its headings if they are not the
    column names, the order of its rows and how many are printed."""

    kind: str = "parquet"
    headings: list[str] | None = None
    order: Sequence[Column] = ()
    shown: int = 20


def _layouts() -> dict[str, Layout]:
    runs = Layout("report", ["Passenger ID", "Longest Run"], [F.desc("longestRun"), F.asc("passengerId")])
    months = Layout("single", None, [F.asc_nulls_first("Month")])
    pair = ["Passenger 1 ID", "Passenger 2 ID", "Number of flights together", "From", "To"]
    flyers = [F.desc("numberOfFlights"), F.asc("passengerId"), F.asc("firstName"), F.asc("lastName")]
    return {
        "flights_by_month": months,
        "flights_by_month_split": months,
        "flights_by_month_csv": months,
        "frequent_flyers": Layout("parts", None, flyers, 10),
        "frequent_flyers_csv": Layout("parts", None, flyers, 10),
        "flights_together": Layout("single", shown=10),
        "flights_together_csv": Layout("single", shown=10),
        "repeat_bookings": Layout("single", [pair[0], pair[2]], [F.desc("numberOfFlightsTogether")], 10),
        "flown_together": Layout("single", pair, shown=10),
        "flown_together_detail": Layout("single", [*pair, "Date"], shown=10),
        "longest_run": runs,
        "longest_run_itinerary": runs,
        "longest_run_csv": runs,
    }


def write_output(report: DataFrame, name: str, output_dir: str) -> tuple[DataFrame, list[Row]]:
    """Compute ``report`` once and write it in its layout to its own folder under
    ``output_dir``. Returns its stored rows and the first of them."""
    layout = _layouts().get(name, Layout())
    path = os.path.join(output_dir, name)
    stored = written(report, name)
    if layout.kind == "single":
        sinks.write_csv_single(stored, path, layout.headings, layout.order)
    elif layout.kind == "parts":
        sinks.write_csv(stored.orderBy(*layout.order), path, layout.headings)
    elif layout.kind == "report":
        sinks.write_report(stored, path, layout.headings, layout.order)
    else:
        stored.write.mode("overwrite").parquet(path)
    return stored, sinks.preview(stored.orderBy(*layout.order) if layout.order else stored, layout.shown)


def run(spark: SparkSession, report: str, tables_dir: str, output_dir: str, **parameters) -> list[Row]:
    """Write the named report over ``tables_dir``; returns its first rows."""
    return write_output(getattr(queries, report)(spark, tables_dir, **parameters), report, output_dir)[1]


def reports_from_csv(
    spark: SparkSession,
    flights: str,
    passengers: str,
    output_dir: str,
    home: str = "UK",
    limit: int = 100,
    more_than: int = 3,
) -> DataFrame:
    """Write the five main reports over the booking files at ``flights`` and the
    register files at ``passengers``, and print the first rows of each. Returns one row
    per report: its number of rows and the total of its count column."""
    lines = read_delivered_files(spark, flights, fd.FLIGHTS).unionByName(
        read_delivered_files(spark, passengers, fd.PASSENGERS)
    )
    feed = written(lines, "delivered-lines")
    flown = cotravel.flown_together(fd.scan_flights(feed), fd.scan_passengers(feed), more_than)
    reports = [
        ("flights_by_month", "numberOfFlights", fp.flights_by_month_csv(feed)),
        ("frequent_flyers", "numberOfFlights", fp.frequent_flyers_csv(feed, limit)),
        ("longest_run", "longestRun", fp.longest_run_csv(feed, home, limit)),
        ("flights_together", "numberOfFlightsTogether", fp.flights_together_csv(feed, more_than)),
        ("flown_together", "numberOfFlightsTogether", flown),
    ]
    log = None
    for name, counted, report in reports:
        stored, first = write_output(report, name, output_dir)
        print(name, *first, sep="\n")
        entry = stored.agg(
            F.lit(name).alias("report"),
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(counted), F.lit(0)).cast("bigint").alias("total"),
        )
        log = entry if log is None else log.unionByName(entry)
    return log


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    jobs = parser.add_subparsers(dest="job", required=True)
    for job, places in {
        "report": ["name", "tables", "output"],
        "csv": ["flights", "passengers", "output"],
        "load": ["delivered", "tables", "store"],
    }.items():
        command = jobs.add_parser(job)
        for place in places:
            command.add_argument(place)
        if job != "load":
            command.add_argument("--home", default=argparse.SUPPRESS)
            command.add_argument("--limit", type=int, default=argparse.SUPPRESS)
            command.add_argument("--more-than", type=int, default=argparse.SUPPRESS)
    args = vars(parser.parse_args())
    job = args.pop("job")
    spark = SparkSession.builder.appName(f"contrail-{job}").getOrCreate()
    if job == "report":
        print(*run(spark, args.pop("name"), args.pop("tables"), args.pop("output"), **args), sep="\n")
    elif job == "csv":
        reports_from_csv(spark, args.pop("flights"), args.pop("passengers"), args.pop("output"), **args).show()
    else:
        tables = args["tables"]
        delivered = read_delivered_files(spark, args["delivered"])
        load_deliveries(delivered, read_bookings(spark, tables), read_passengers(spark, tables), args["store"])


if __name__ == "__main__":
    main()
