"""Enrichment, reshaping and calendar queries over the staged listings and the warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.functions import calendars as K
from carlot.functions import columns as C
from carlot.jobs.load import DIMENSION_BROADCAST_BYTES
from carlot.operators.listings import weekly_new_listings
from carlot.operators.reshape import generate_series, star, unpivot, value_frequencies
from carlot.operators.suburbs import suggest_suburbs
from carlot.plans.context import REPORT_DATE, built_warehouse
from carlot.sources.tables import read_gazetteer, read_listing_cards

# Reference point for distances: near the geographic centre of Australia.
REFERENCE_LATITUDE = -25.0
REFERENCE_LONGITUDE = 134.0
# Odometer band width in kilometres.
ODOMETER_BAND_KM = 10_000
# Price histogram: 20 equal buckets over [0, 200,000) dollars.
PRICE_BUCKET_RANGE = (0, 200_000)
PRICE_BUCKETS = 20
# The observed period of the bundled snapshots, used for week spines.
PERIOD_START = dt.date(2024, 1, 1)
PERIOD_END = dt.date(2024, 6, 30)


def _wh(spark, data_dir):
    return built_warehouse(spark, data_dir)


def car_hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    cars = _wh(spark, data_dir).table("car_dim")
    return cars.select("car_key", "year", "car_model", "type",
                       C.hash_key("year", "car_model", "type").alias("car_hash"))


def location_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    locations = _wh(spark, data_dir).table("location_dim")
    miles = C.haversine_miles(F.lit(REFERENCE_LATITUDE), F.lit(REFERENCE_LONGITUDE),
                              F.col("geolocation.latitude"), F.col("geolocation.longitude"))
    return locations.select("location_key", "suburb", "state",
                            (miles * F.lit(C.KM_PER_MILE)).alias("distance_km"), miles.alias("distance_mi"))


def listing_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    obt = _wh(spark, data_dir).table("listings_obt")
    return obt.select(
        "car_key",
        "location_key",
        "price",
        "odometer",
        C.safe_subtract("price", "avg_price_state").cast("double").alias("gap_to_state"),
        C.safe_divide("price", "odometer").cast("double").alias("price_per_km"),
        C.equal_width_bucket("price", *PRICE_BUCKET_RANGE, PRICE_BUCKETS).cast("bigint").alias("price_bucket"),
        C.log_natural("price").alias("log_price"),
    )


def _scrape_dates(spark, data_dir) -> DataFrame:
    return _wh(spark, data_dir).table("listings_staging").select("date").distinct()


def scrape_date_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.calendar_fields(_scrape_dates(spark, data_dir), "date")


def scrape_date_age(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    d = F.col("date")
    return _scrape_dates(spark, data_dir).select(
        d,
        K.periods_since(d, as_of, "day").alias("days_since"),
        K.periods_since(d, as_of, "week").alias("weeks_since"),
        K.periods_since(d, as_of, "month").alias("months_since"),
    )


def _scrape_period(spark, data_dir) -> tuple[dt.date, dt.date]:
    first, last = _scrape_dates(spark, data_dir).agg(F.min("date"), F.max("date")).first()
    return first, last


def scrape_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily calendar over the scrape period (first to last scrape day, inclusive)."""
    first, last = _scrape_period(spark, data_dir)
    return K.date_dimension(spark, first, last + dt.timedelta(days=1))


def _calendar_years(spark, data_dir) -> DataFrame:
    """Every day of the calendar years around the scrape period, so whole fiscal years are covered."""
    first, last = _scrape_period(spark, data_dir)
    return K.date_spine(spark, dt.date(first.year - 1, 1, 1), dt.date(last.year + 2, 1, 1), "day")


def fiscal_year_dates(spark: SparkSession, data_dir: str, year_end_month: int = 12) -> DataFrame:
    """52/53-week fiscal years around the scrape period.

    Years end on the Saturday nearest 31 December and are labelled with the
    calendar year they end in.
    """
    return K.fiscal_year_dates(_calendar_years(spark, data_dir), "date_day", year_end_month, 1, shift_year=0)


def fiscal_periods(spark: SparkSession, data_dir: str, year_end_month: int = 12) -> DataFrame:
    """Retail 4-5-4 fiscal periods of the fiscal years around the scrape period."""
    return K.fiscal_periods(_calendar_years(spark, data_dir), "date_day", year_end_month, 1, shift_year=0)


def odometer_band_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free 10,000 km bands from 0 up to the largest staged odometer."""
    top = _wh(spark, data_dir).table("listings_staging").agg(F.max("odometer")).first()[0] or 0
    n = int(top) // ODOMETER_BAND_KM + 1
    series = generate_series(spark, n)
    return series.select("generated_number", ((F.col("generated_number") - 1) * ODOMETER_BAND_KM).alias("band_start_km"))


def weekly_listing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """New fact listings and mean price per Sunday-start week and state over the observed period."""
    wh = _wh(spark, data_dir)
    rows = (
        wh.table("listing_fact")
        .join(wh.broadcastable("date_dim", DIMENSION_BROADCAST_BYTES), "date_key")
        .join(wh.broadcastable("location_dim", DIMENSION_BROADCAST_BYTES).select("location_key", "state"), "location_key")
        .select("date", "state", "price")
    )
    first_week = PERIOD_START - dt.timedelta(days=(PERIOD_START.isoweekday() % 7))
    last_week = PERIOD_END - dt.timedelta(days=(PERIOD_END.isoweekday() % 7))
    return weekly_new_listings(rows, first_week, last_week)


def select_columns_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    obt = _wh(spark, data_dir).table("listings_obt")
    return star(obt, ["DATE_KEY", "CAR_KEY", "LOCATION_KEY", "GEOLOCATION"], prefix="obt_")


def unpivot_listing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _wh(spark, data_dir).table("listings_staging").select(
        "date", "price", "odometer", "year", "car_model", "type", "suburb", "state")
    return unpivot(staged, keep=["date", "car_model", "type", "suburb", "state"], cast_to="string")


def column_value_frequencies(spark: SparkSession, data_dir: str, column: str = "suburb") -> DataFrame:
    return value_frequencies(read_listing_cards(spark, data_dir), column)


def approx_distinct_listings(spark: SparkSession, data_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct listing values per state from a HyperLogLog++ sketch (1% standard error)."""
    staged = _wh(spark, data_dir).table("listings_staging")
    value = F.struct("year", "car_model", "type", "suburb", "price", "odometer")
    return staged.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct(value, relative_error).alias("approx_distinct")
    )


def suggest_suburb_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gazetteer entry that each unknown suburb most likely stands for."""
    return suggest_suburbs(_wh(spark, data_dir).table("listings_staging"), read_gazetteer(spark, data_dir))
