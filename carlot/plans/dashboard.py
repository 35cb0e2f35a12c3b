"""Dashboard and market-report queries over the published wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carlot.operators import dashboard as D
from carlot.plans.context import built_warehouse


def _obt(spark: SparkSession, data_dir: str) -> DataFrame:
    return built_warehouse(spark, data_dir).table("listings_obt")


def price_distribution_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.price_distribution_by_model(_obt(spark, data_dir))


def top_models(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return D.top_models(_obt(spark, data_dir), k)


def price_odometer_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.price_odometer_by_year(_obt(spark, data_dir))


def listing_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.listing_share_by_state(_obt(spark, data_dir))


def models_listed(spark: SparkSession, data_dir: str, state=None, year=None) -> DataFrame:
    return D.models_listed(_obt(spark, data_dir), state=state, year=year)


def state_vs_national(spark: SparkSession, data_dir: str, state=None, year=None) -> DataFrame:
    return D.state_vs_national(_obt(spark, data_dir), state=state, year=year)


def suburb_price_map(spark: SparkSession, data_dir: str, state=None, year=None) -> DataFrame:
    return D.suburb_price_map(_obt(spark, data_dir), state=state, year=year)


def odometer_by_model(spark: SparkSession, data_dir: str, state=None, year=None) -> DataFrame:
    return D.odometer_by_model(_obt(spark, data_dir), state=state, year=year)


def national_average(
    spark: SparkSession, data_dir: str, car_model="COROLLA ", year=None, odometer_range=(0, 100_000)
) -> DataFrame:
    """Mean price of recent Corollas (model text as cleaned, trailing space kept) under 100,000 km."""
    return D.national_average(_obt(spark, data_dir), car_model=car_model, year=year, odometer_range=odometer_range)


def listing_value_table(spark: SparkSession, data_dir: str, car_model=None, year=None, odometer_range=None) -> DataFrame:
    return D.listing_value_table(_obt(spark, data_dir), car_model=car_model, year=year, odometer_range=odometer_range)


def price_odometer_by_type(spark: SparkSession, data_dir: str, car_model=None, year=None, odometer_range=None) -> DataFrame:
    return D.price_odometer_by_type(_obt(spark, data_dir), car_model=car_model, year=year, odometer_range=odometer_range)


def price_trend(spark: SparkSession, data_dir: str, car_model=None, year=None, odometer_range=None) -> DataFrame:
    return D.price_trend(_obt(spark, data_dir), car_model=car_model, year=year, odometer_range=odometer_range)


def price_quantiles_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.price_quantiles_by_model(_obt(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.approx_price_quantiles(_obt(spark, data_dir))
