"""Pipeline queries: the staged tables, the star schema and the wide table.

Each function takes a session and the folder holding the raw tables and
returns a DataFrame; tables come from the backfilled warehouse
(:mod:`carlot.plans.context`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.checks.core import quality_report
from carlot.checks.warehouse import dimension_tests, fact_tests, staging_tests, wide_table_tests
from carlot.jobs.identities import INDEX, FactIndex
from carlot.jobs.load import apply_snapshot
from carlot.jobs.withdraw import withdraw_day
from carlot.operators.keys import current_max_key
from carlot.operators.warehouse import unresolvable_listings
from carlot.plans.context import REPORT_DATE, built_warehouse, fresh_warehouse
from carlot.sources.tables import read_listing_cards
from carlot.storage import Warehouse


def staged_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned and typed listings (``listings_staging``)."""
    return built_warehouse(spark, data_dir).table("listings_staging")


def staged_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoded (suburb, state) pairs seen in the raw cards (``locations_staging``)."""
    return built_warehouse(spark, data_dir).table("locations_staging")


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return built_warehouse(spark, data_dir).table("date_dim")


def car_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return built_warehouse(spark, data_dir).table("car_dim")


def location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return built_warehouse(spark, data_dir).table("location_dim")


def listing_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return built_warehouse(spark, data_dir).table("listing_fact").select(
        "date_key", "car_key", "location_key", "price", "odometer"
    )


def listings_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent fact rows with dimensions and national and state mean prices."""
    return built_warehouse(spark, data_dir).table("listings_obt")


def lost_location_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged listings with no known location on their own date, so never in the fact."""
    wh = built_warehouse(spark, data_dir)
    return unresolvable_listings(
        wh.table("listings_staging"),
        wh.table("location_dim"),
        wh.table("work/new_locations").select("suburb", "state", "known_from"),
    )


def warehouse_before(spark: SparkSession, full: Warehouse, day: dt.date) -> Warehouse:
    """``full`` as it stood after loading every snapshot dated before ``day``.

    Keys follow first-seen order, so the earlier state is a key prefix of
    each dimension: the cars and locations first seen before ``day`` hold
    the lowest keys.  Only the prefix lengths are counted.  The dimensions are
    copied; the facts of earlier dates are read where they lie.
    """
    day_text = day.isoformat()
    n_cars = (
        full.table("listings_staging").filter(F.col("date") < F.lit(day))
        .select("year", "car_model", "type").distinct().count()
    )
    n_locations = full.table("work/located").filter(F.col("first_date") < F.lit(day_text)).count()
    wh = fresh_warehouse(spark, "daily-load")
    wh.replace(full.table("australian_suburbs"), "australian_suburbs")
    dates = wh.replace(full.table("date_dim").filter(F.col("date") < F.lit(day)), "date_dim")
    wh.replace(full.table("car_dim").filter(F.col("car_key") <= n_cars), "car_dim")
    wh.replace(full.table("location_dim").filter(F.col("location_key") <= n_locations), "location_dim")
    earlier = F.col("date_key") <= current_max_key(dates, "date_key")
    wh.borrow(full.table("listing_fact").filter(earlier), "listing_fact")
    wh.borrow(FactIndex(full).rows().filter(earlier), INDEX)
    return wh


def daily_snapshot_load(spark: SparkSession, data_dir: str, day: dt.date = REPORT_DATE) -> DataFrame:
    """Fact rows inserted by loading ``day`` on top of every earlier snapshot.

    The day's cards are applied as one incremental load (staging, dimension
    growth, fact append, wide-table rebuild and the tests after each layer)
    to the warehouse as it stood after the previous day.
    """
    wh = warehouse_before(spark, built_warehouse(spark, data_dir), day)
    cards = read_listing_cards(spark, data_dir)
    added = apply_snapshot(wh, cards.filter(F.col("date") == F.lit(day.isoformat())), day).new_facts
    return (
        added.join(wh.table("car_dim"), "car_key")
        .join(wh.table("location_dim"), "location_key")
        .select(
            "date_key", "car_key", "location_key", "year", "car_model", "type", "suburb", "state", "price", "odometer"
        )
    )


# Scrape day that the withdrawal query takes back.
WITHDRAWN_DAY = dt.date(2024, 2, 10)


def withdraw_scrape_day(spark: SparkSession, data_dir: str, day: dt.date = WITHDRAWN_DAY) -> DataFrame:
    """Facts that change when the cards of ``day`` are taken back; the corrected warehouse is written beside the full one."""
    corrected = fresh_warehouse(spark, "withdrawn-day")
    return withdraw_day(built_warehouse(spark, data_dir), corrected, read_listing_cards(spark, data_dir), day, REPORT_DATE)


def warehouse_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse's 31 declared and natural-key data tests with failures and flags."""
    wh = built_warehouse(spark, data_dir)
    tests = (
        staging_tests(wh.table("listings_staging"), wh.table("locations_staging"), wh.stored_types("listings_staging"), wh.measured("listings_staging"))
        + dimension_tests(wh.table("date_dim"), wh.table("car_dim"), wh.table("location_dim"))
        + fact_tests(wh.table("listing_fact"))
        + wide_table_tests(wh.table("listings_obt"), wh.measured("listings_obt"))
    )
    return quality_report(tests)
