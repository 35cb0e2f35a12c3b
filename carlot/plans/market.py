"""Market queries over the staged listings and the wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carlot.operators import market, valuation
from carlot.plans.context import built_warehouse


def price_outliers_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent listings that are likely bargains, errors or unusual cars, by their price."""
    return market.price_outliers(built_warehouse(spark, data_dir).table("listings_obt"))


def suburb_supply_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the supply of a model is rising: new cars per week and suburb."""
    return market.supply_trend(built_warehouse(spark, data_dir).table("listings_staging"))


def state_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """How prices move in each state, for the same cars from week to week."""
    return market.state_price_index(built_warehouse(spark, data_dir).table("listings_staging"))


def fair_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which recent listings are the best value for their variant, year and odometer."""
    return valuation.fair_prices(built_warehouse(spark, data_dir).table("listings_obt"))


def local_market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a buyer should look further away: prices within 100 km of each suburb against the nation's."""
    return valuation.nearby_prices(built_warehouse(spark, data_dir).table("listings_obt"))


def daily_market_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars on sale in each state every day, and how many arrived, left or changed price."""
    return market.daily_stock(built_warehouse(spark, data_dir).table("listings_staging"))


def model_value_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of its price that each car model keeps with every year of age."""
    return market.value_retention(built_warehouse(spark, data_dir).table("listings_obt"))


def price_per_distance_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of the price per 1,000 km driven, for each car model."""
    return market.price_per_distance(built_warehouse(spark, data_dir).table("listings_obt"))


def weekly_listing_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different cars and places among the new listings of the 7 days up to each date."""
    warehouse = built_warehouse(spark, data_dir)
    return market.weekly_variety(warehouse.table("listing_fact"), warehouse.table("date_dim"))
