"""The market dashboard's queries over the wide table.

Every chart is a grouped aggregate over ``listings_obt``.  Medians and
quantiles are exact and interpolated (``percentile``): Spark combines them
map-side as value-to-count maps, so a group's memory is bounded by its
distinct prices or distances, not its row count, and a dominant model does not
hold its rows in one task.  The national benchmark is the stored
``avg_price_national``, computed before any filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def filter_listings(
    obt: DataFrame,
    state: str | None = None,
    year: int | None = None,
    car_model: str | None = None,
    odometer_range: tuple[int, int] | None = None,
) -> DataFrame:
    """Apply the dashboard's optional filters; an unset filter keeps every row."""
    if state is not None:
        obt = obt.filter(F.col("state") == F.lit(state))
    if year is not None:
        obt = obt.filter(F.col("year") == F.lit(year))
    if car_model is not None:
        obt = obt.filter(F.col("car_model") == F.lit(car_model))
    if odometer_range is not None:
        low, high = odometer_range
        obt = obt.filter(F.col("odometer").between(F.lit(low), F.lit(high)))
    return obt


def exact_median(column: str) -> F.Column:
    return F.percentile(F.col(column), F.lit(0.5))


def price_distribution_by_model(obt: DataFrame) -> DataFrame:
    return obt.groupBy("car_model").agg(
        F.min("price").alias("min_price"),
        F.avg("price").alias("mean_price"),
        exact_median("price").alias("median_price"),
        F.max("price").alias("max_price"),
    )


def top_models(obt: DataFrame, k: int = 5) -> DataFrame:
    """The k most-listed models, ties broken by model name.

    The ranking window runs over one row per model and is planned with a
    per-partition top-k limit before its single exchange.
    """
    counts = obt.groupBy("car_model").agg(F.count(F.lit(1)).alias("listings"))
    order = Window.orderBy(F.col("listings").desc(), F.col("car_model").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select(F.col("rank").cast("int"), "car_model", "listings")
    )


def price_odometer_by_year(obt: DataFrame) -> DataFrame:
    return obt.groupBy("year").agg(
        exact_median("odometer").alias("median_odometer"), F.avg("price").alias("mean_price")
    )


def listing_share_by_state(obt: DataFrame) -> DataFrame:
    counts = obt.groupBy("state").agg(F.count(F.lit(1)).alias("listings"))
    total = F.sum("listings").over(Window.partitionBy())
    return counts.select("state", "listings", (F.lit(100.0) * F.col("listings") / total).alias("share_pct"))


def models_listed(obt: DataFrame, state: str | None = None, year: int | None = None) -> DataFrame:
    return (
        filter_listings(obt, state=state, year=year)
        .groupBy("car_model")
        .agg(F.count(F.lit(1)).alias("listings"), F.avg("price").alias("mean_price"))
    )


def state_vs_national(obt: DataFrame, state: str | None = None, year: int | None = None) -> DataFrame:
    grouped = (
        filter_listings(obt, state=state, year=year)
        .groupBy("state", "car_model")
        .agg(F.avg("price").alias("state_mean_price"), F.avg("avg_price_national").alias("national_benchmark"))
    )
    return grouped.select(
        "state",
        "car_model",
        "state_mean_price",
        "national_benchmark",
        (F.col("state_mean_price") - F.col("national_benchmark")).alias("price_gap"),
        F.try_divide(F.col("state_mean_price"), F.col("national_benchmark")).alias("price_ratio"),
    )


def suburb_price_map(obt: DataFrame, state: str | None = None, year: int | None = None) -> DataFrame:
    """Per suburb: its point (one location per suburb and state), median and mean price, median distance."""
    return (
        filter_listings(obt, state=state, year=year)
        .groupBy("state", "suburb")
        .agg(
            F.max(F.col("geolocation.longitude")).alias("longitude"),
            F.max(F.col("geolocation.latitude")).alias("latitude"),
            exact_median("price").alias("median_price"),
            F.avg("price").alias("mean_price"),
            exact_median("odometer").alias("median_odometer"),
        )
    )


def odometer_by_model(obt: DataFrame, state: str | None = None, year: int | None = None) -> DataFrame:
    return (
        filter_listings(obt, state=state, year=year)
        .groupBy("car_model")
        .agg(exact_median("odometer").alias("median_odometer"))
        .orderBy(F.col("median_odometer").asc(), F.col("car_model").asc())
    )


def national_average(
    obt: DataFrame,
    car_model: str | None = None,
    year: int | None = None,
    odometer_range: tuple[int, int] | None = None,
) -> DataFrame:
    """One row: how many listings pass the filters and their mean price (NULL when none)."""
    return filter_listings(obt, car_model=car_model, year=year, odometer_range=odometer_range).agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price").alias("mean_price")
    )


def listing_value_table(
    obt: DataFrame,
    car_model: str | None = None,
    year: int | None = None,
    odometer_range: tuple[int, int] | None = None,
) -> DataFrame:
    return (
        filter_listings(obt, car_model=car_model, year=year, odometer_range=odometer_range)
        .groupBy("state", "suburb", "type")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.avg("price").alias("mean_price"),
            exact_median("odometer").alias("median_odometer"),
            F.avg(F.col("price") - F.col("avg_price_national")).alias("mean_gap_to_national"),
        )
    )


def price_odometer_by_type(
    obt: DataFrame,
    car_model: str | None = None,
    year: int | None = None,
    odometer_range: tuple[int, int] | None = None,
) -> DataFrame:
    return (
        filter_listings(obt, car_model=car_model, year=year, odometer_range=odometer_range)
        .groupBy("type")
        .agg(exact_median("odometer").alias("median_odometer"), F.avg("price").alias("mean_price"))
    )


def price_trend(
    obt: DataFrame,
    car_model: str | None = None,
    year: int | None = None,
    odometer_range: tuple[int, int] | None = None,
) -> DataFrame:
    return (
        filter_listings(obt, car_model=car_model, year=year, odometer_range=odometer_range)
        .groupBy("date", "state")
        .agg(F.count(F.lit(1)).alias("listings"), F.avg("price").alias("mean_price"))
    )


def price_quantiles_by_model(obt: DataFrame) -> DataFrame:
    """Exact interpolated price quartiles per (year, model)."""
    q = F.percentile(F.col("price"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (
        obt.groupBy("year", "car_model")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("year", "car_model", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))
    )


def approx_price_quantiles(obt: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile per model from a mergeable sketch.

    ``percentile_approx`` returns a price present in the group whose rank is
    within ``n / accuracy`` of the exact rank, in bounded memory per group.
    """
    q = F.percentile_approx(F.col("price"), [0.5, 0.9], accuracy)
    return (
        obt.groupBy("car_model")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("car_model", "n", F.col("_q")[0].cast("bigint").alias("approx_p50"), F.col("_q")[1].cast("bigint").alias("approx_p90"))
    )
