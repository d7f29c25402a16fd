"""Named queries over a folder of booking tables.

Each function takes a session and the folder holding ``bookings.parquet``,
``passengers.parquet`` and ``feed_lines.parquet`` and returns the report as a
lazy DataFrame with the default parameters. They are the entry points for
scheduling a report by name; the report logic lives in ``contrail.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail import loads
from contrail.plans import cotravel, encounters, feed, flyers, itineraries, models, quality, register, traffic
from contrail.session import work_dir
from contrail.sources import feed as fd
from contrail.sources.tables import read_bookings, read_feed_lines, read_passengers


def _b(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_bookings(spark, tables_dir)


def _p(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_passengers(spark, tables_dir)


def _f(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_lines(spark, tables_dir)


# --- traffic -----------------------------------------------------------------


def flights_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.flights_by_month(_b(spark, tables_dir))


def flights_by_month_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.flights_by_month_split(_b(spark, tables_dir))


def flights_by_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.flights_by_year_month(_b(spark, tables_dir))


def month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.month_over_month(_b(spark, tables_dir))


def route_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.route_traffic(_b(spark, tables_dir))


def country_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.country_traffic(_b(spark, tables_dir))


def busiest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.busiest_days(_b(spark, tables_dir))


def monthly_origin_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.monthly_origin_pivot(_b(spark, tables_dir))


def route_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.route_month_counts(_b(spark, tables_dir))


def bookings_per_passenger_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.bookings_per_passenger_histogram(_b(spark, tables_dir))


def monthly_active_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.monthly_active_passengers(_b(spark, tables_dir))


def approx_monthly_active_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_monthly_active_passengers(_b(spark, tables_dir))


def approx_route_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_route_passengers(_b(spark, tables_dir))


def sample_bookings_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.sample_bookings_by_month(_b(spark, tables_dir))


# --- passengers --------------------------------------------------------------


def frequent_flyers(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    return flyers.frequent_flyers(_b(spark, tables_dir), _p(spark, tables_dir), limit)


def frequent_flyers_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flyers.frequent_flyers_by_year(_b(spark, tables_dir), _p(spark, tables_dir))


def repeat_bookings(spark: SparkSession, tables_dir: str, more_than: int = 3) -> DataFrame:
    return flyers.repeat_bookings(_b(spark, tables_dir), _p(spark, tables_dir), more_than)


def passenger_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flyers.passenger_profile(_b(spark, tables_dir), _p(spark, tables_dir))


def home_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flyers.home_country(_b(spark, tables_dir))


def first_flight_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flyers.first_flight_cohorts(_b(spark, tables_dir))


def unknown_passenger_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flyers.unknown_passenger_bookings(_b(spark, tables_dir), _p(spark, tables_dir))


def passengers_never_flown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flyers.passengers_never_flown(_b(spark, tables_dir), _p(spark, tables_dir))


def duplicate_passenger_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flyers.duplicate_passenger_ids(_p(spark, tables_dir))


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flyers.name_variants(_p(spark, tables_dir))


# --- co-travel ---------------------------------------------------------------


def flight_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cotravel.flight_manifests(_b(spark, tables_dir))


def manifest_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cotravel.manifest_size_distribution(_b(spark, tables_dir))


def approx_manifest_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cotravel.approx_manifest_size_quantiles(_b(spark, tables_dir))


def busiest_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cotravel.busiest_flights(_b(spark, tables_dir))


def co_travel_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cotravel.co_travel_edges(_b(spark, tables_dir))


def flights_together(spark: SparkSession, tables_dir: str, more_than: int = 3) -> DataFrame:
    return cotravel.flights_together(_b(spark, tables_dir), _p(spark, tables_dir), more_than)


def top_co_traveller_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cotravel.top_co_traveller_pairs(_b(spark, tables_dir), _p(spark, tables_dir))


def companion_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cotravel.companion_summary(_b(spark, tables_dir), _p(spark, tables_dir))


def co_traveller_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cotravel.co_traveller_counts(_b(spark, tables_dir))


def flown_together(spark: SparkSession, tables_dir: str, more_than: int = 3) -> DataFrame:
    return cotravel.flown_together(_b(spark, tables_dir), _p(spark, tables_dir), more_than)


def flown_together_detail(spark: SparkSession, tables_dir: str, more_than: int = 3) -> DataFrame:
    return cotravel.flown_together_detail(_b(spark, tables_dir), _p(spark, tables_dir), more_than)


# --- itineraries -------------------------------------------------------------


def longest_run(spark: SparkSession, tables_dir: str, home: str = "UK", limit: int = 100) -> DataFrame:
    return itineraries.longest_run(_b(spark, tables_dir), home, limit)


def longest_run_itinerary(spark: SparkSession, tables_dir: str, home: str = "UK", limit: int = 100) -> DataFrame:
    return itineraries.longest_run_itinerary(_b(spark, tables_dir), home, limit)


def longest_run_by_home(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.longest_run_by_home(_b(spark, tables_dir))


def passenger_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.passenger_itineraries(_b(spark, tables_dir))


def passenger_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.passenger_trips(_b(spark, tables_dir))


def next_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.next_destination(_b(spark, tables_dir))


# --- data quality ------------------------------------------------------------


def bookings_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.bookings_clean(_b(spark, tables_dir))


def booking_multiplicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.booking_multiplicity(_b(spark, tables_dir))


def flight_route_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.flight_route_conflicts(_b(spark, tables_dir))


def double_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.double_bookings(_b(spark, tables_dir))


def flight_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.flight_register(_b(spark, tables_dir))


def date_format_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.date_format_audit(_b(spark, tables_dir))


# --- delivered files -----------------------------------------------------------


def scan_flights_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.scan_flights(_f(spark, tables_dir))


def scan_passengers_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.scan_passengers(_f(spark, tables_dir))


def scan_csv_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.scan_flight_strings(_f(spark, tables_dir))


def scan_ordered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.scan_positional(_f(spark, tables_dir))


def quarantine_bad_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.quarantine_bad_feed_rows(_f(spark, tables_dir))


def feed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_file_audit(_f(spark, tables_dir))


def ingest_feed_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.ingest_feed_bookings(_f(spark, tables_dir))


def load_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The booking table after all delivered files are loaded into a new store."""
    store = work_dir(spark, "store")
    bookings = _b(spark, tables_dir)
    loads.load_deliveries(_f(spark, tables_dir), bookings, _p(spark, tables_dir), store)
    return loads.stored_bookings(bookings, store)


def passenger_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.passenger_upsert(_p(spark, tables_dir), _f(spark, tables_dir))


def flights_by_month_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.flights_by_month_csv(_f(spark, tables_dir))


def frequent_flyers_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.frequent_flyers_csv(_f(spark, tables_dir))


def flights_together_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.flights_together_csv(_f(spark, tables_dir))


def longest_run_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.longest_run_csv(_f(spark, tables_dir))


# --- networks, estimates and models --------------------------------------------


def passenger_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.passenger_segments(_b(spark, tables_dir), _p(spark, tables_dir))


def booking_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.booking_volume_forecast(_b(spark, tables_dir))


# --- who is who, and who could have met ------------------------------------------


def passenger_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return register.passenger_master(_p(spark, tables_dir), _b(spark, tables_dir))


def name_misspellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return register.name_misspellings(_p(spark, tables_dir))


def names_at_booking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return register.names_at_booking(_f(spark, tables_dir), _p(spark, tables_dir))


def contact_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encounters.contact_chains(_b(spark, tables_dir))


def overlapping_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encounters.overlapping_stays(_b(spark, tables_dir), _p(spark, tables_dir))
