"""Listing-level summaries over staged listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# An advertised listing value: identity by value, since listings carry no id.
LISTING_VALUE = ["year", "car_model", "type", "suburb", "state", "price", "odometer"]


def days_on_market(staged: DataFrame) -> DataFrame:
    """First and last scrape date and number of scrape days per listing value.

    Staged rows are distinct on (value, date), so the row count per value is
    the number of distinct days; the aggregate is combined map-side.
    """
    return staged.groupBy(*LISTING_VALUE).agg(
        F.min("date").alias("first_seen"),
        F.max("date").alias("last_seen"),
        F.count(F.lit(1)).alias("days_seen"),
    )


def weekly_new_listings(fact_rows: DataFrame, first_week, last_week) -> DataFrame:
    """New listings and mean price per (Sunday-start week, state), with empty weeks shown.

    ``fact_rows`` holds (date, state, price) of fact rows.  Each state present
    expands into the weeks from ``first_week`` to ``last_week`` (both week
    starts, inclusive); the counts are then left-joined onto that grid.
    """
    week = F.date_sub(F.col("date"), F.dayofweek(F.col("date")) - 1)
    counts = fact_rows.groupBy(week.alias("week_start"), "state").agg(
        F.count(F.lit(1)).alias("new_listings"), F.avg("price").alias("mean_price")
    )
    weeks = F.sequence(F.lit(first_week).cast("date"), F.lit(last_week).cast("date"), F.expr("interval 7 days"))
    grid = fact_rows.select("state").distinct().select(F.explode(weeks).alias("week_start"), "state")
    return grid.join(counts, ["week_start", "state"], "left").select(
        "week_start", "state", F.coalesce("new_listings", F.lit(0)).cast("bigint").alias("new_listings"), "mean_price"
    )


# A listing identity without its price: the same car at the same place with the same distance.
LISTING_IDENTITY = ["year", "car_model", "type", "suburb", "state", "odometer"]


def price_changes(staged: DataFrame) -> DataFrame:
    """Price changes of advertised listings between consecutive scrape days on which they appear.

    A change is recorded when an identity showed exactly one price on both
    days and the price differs; days with two prices for one identity (two
    adverts alike) are skipped as ambiguous.  The window runs per identity,
    whose group holds one row per day it was seen.
    """
    daily = staged.groupBy(*LISTING_IDENTITY, "date").agg(
        F.min("price").alias("price"), F.count(F.lit(1)).alias("_prices")
    )
    ordered = Window.partitionBy(*LISTING_IDENTITY).orderBy("date")
    with_previous = daily.select(
        "*",
        F.lag("price").over(ordered).alias("previous_price"),
        F.lag("_prices").over(ordered).alias("_previous_prices"),
        F.lag("date").over(ordered).alias("previous_date"),
    )
    changed = with_previous.filter(
        (F.col("_prices") == 1) & (F.col("_previous_prices") == 1) & (F.col("price") != F.col("previous_price"))
    )
    return changed.select(
        *LISTING_IDENTITY,
        "previous_date",
        "date",
        "previous_price",
        "price",
        (F.col("price") - F.col("previous_price")).alias("change"),
        F.try_divide(F.col("price") - F.col("previous_price"), F.col("previous_price")).cast("double").alias("change_ratio"),
    )


def days_on_market_by_model(spans: DataFrame) -> DataFrame:
    """Per model: listing values, median and mean days seen, and the share seen on a single day."""
    return spans.groupBy("car_model").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile(F.col("days_seen"), F.lit(0.5)).alias("median_days_seen"),
        F.avg("days_seen").alias("mean_days_seen"),
        (F.count_if(F.col("days_seen") == 1) / F.count(F.lit(1))).alias("single_day_share"),
    )


def days_to_sell_by_model(spans: DataFrame, last_scrape_day) -> DataFrame:
    """Per model: listing values that stopped appearing before the last scrape day, and their time on market.

    Days on market is the calendar span from first to last sighting,
    inclusive.  Values still advertised on the last scrape day are left out:
    they have not left the market yet.
    """
    gone = spans.filter(F.col("last_seen") < F.lit(last_scrape_day))
    listed = F.datediff(F.col("last_seen"), F.col("first_seen")) + 1
    return gone.groupBy("car_model").agg(
        F.count(F.lit(1)).alias("removed_listings"),
        F.percentile(listed, F.lit(0.5)).alias("median_days_listed"),
        F.avg(listed).alias("mean_days_listed"),
    )
