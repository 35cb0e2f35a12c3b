"""Market movements: unusual prices, new supply and price levels over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlot.functions.calendars import week_start
from carlot.operators.distincts import key_bitmaps, trailing_distinct_counts
from carlot.operators.quantiles import exact_quantiles

CAR = ["year", "car_model", "type"]


def price_outliers(listings: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Listings priced more than ``deviations`` standard deviations from the mean of their model and year.

    Mean and sample standard deviation are over all listings of the (year, car_model).  Groups
    without spread have no outliers.
    """
    group = ["year", "car_model"]
    price = F.col("price").cast("double")
    levels = listings.groupBy(*group).agg(F.avg(price).alias("mean_price"), F.stddev_samp(price).alias("_spread"))
    z = (F.col("price") - F.col("mean_price")) / F.col("_spread")
    return (
        listings.join(levels.filter("_spread > 0"), group)
        .withColumn("z", z)
        .filter(F.abs("z") > deviations)
        .select("date", *CAR, "suburb", "state", "price", "odometer", "mean_price", "z")
    )


def supply_trend(staged: DataFrame) -> DataFrame:
    """Newly listed cars per Sunday-start week, suburb and model, with the change from the week before.

    A car is its values without the price and is new once, on its first date.  Cars seen on the
    first date of all were on sale before and do not count; that date's week has no week before
    it to compare with.
    """
    firsts = staged.groupBy(*CAR, "suburb", "state", "odometer").agg(F.min("date").alias("date"))
    start = staged.agg(F.min("date")).first()[0]
    place = ["state", "suburb", "car_model"]
    weekly = (
        firsts.filter(F.col("date") > F.lit(start))
        .groupBy(week_start(F.col("date")).alias("week_start"), *place)
        .agg(F.count("*").alias("new_listings"))
    )
    earlier = Window.partitionBy(*place).orderBy("week_start")
    follows = F.lag("week_start").over(earlier) == F.date_sub("week_start", 7)
    previous = F.when(follows, F.lag("new_listings").over(earlier)).otherwise(0)
    known = F.col("week_start") > F.lit(start)
    return weekly.withColumn("previous_week", F.when(known, previous)).select(
        "week_start", *place, "new_listings", "previous_week", (F.col("new_listings") - F.col("previous_week")).alias("change"))


def state_price_index(staged: DataFrame) -> DataFrame:
    """Weekly price index per state, chained over the cars priced in both of two successive weeks.

    A car's weekly price is the mean of its rows in the state and week.  The index starts at 100
    and moves with the mean price of the common cars, each counted once, so a changing mix of cars
    does not move it.
    """
    price = F.avg(F.col("price").cast("double")).alias("price")
    weekly = staged.filter("price > 0").groupBy(week_start(F.col("date")).alias("week_start"), "state", *CAR).agg(price)
    in_order = Window.partitionBy("state").orderBy("week_start")
    weeks = weekly.select("week_start", "state").distinct().withColumn("_before", F.lag("week_start").over(in_order))
    before = weekly.select(F.col("week_start").alias("_before"), "state", *CAR, F.col("price").alias("_price_before"))
    baskets = (
        weekly.join(weeks, ["week_start", "state"])
        .join(before, ["_before", "state", *CAR])
        .groupBy("week_start", "state")
        .agg(F.count("*").alias("basket_cars"), F.avg("price").alias("mean_price"), F.avg("_price_before").alias("previous_mean_price"))
    )
    move = F.coalesce(F.col("mean_price") / F.col("previous_mean_price"), F.lit(1.0))
    return weeks.join(baskets, ["week_start", "state"], "left").select(
        "week_start", "state", F.coalesce("basket_cars", F.lit(0)).cast("bigint").alias("basket_cars"),
        "mean_price", "previous_mean_price", (100 * F.product(move).over(in_order)).alias("price_index"))


def daily_stock(staged: DataFrame) -> DataFrame:
    """Cars on sale per day and state, their mean price, and how many arrived, left or changed price.

    A car is its values without the price; its price on a day is the lowest advertised.  The day
    before is the latest earlier date with any listing.  On the first date nothing can be compared,
    so the movements are NULL.  Every date has a row for every state, with 0 cars if need be.
    """
    car = [*CAR, "suburb", "state", "odometer"]
    dated = staged.filter("date is not null")
    cars = dated.groupBy("date", *car).agg(F.min("price").alias("price"))
    dates = dated.select("date").distinct()
    # One row per scrape date.
    in_order = Window.orderBy("date")
    calendar = dates.select("date", F.lag("date").over(in_order).alias("_day_before"), F.lead("date").over(in_order).alias("_day_after"))
    by_car = Window.partitionBy(*car).orderBy("date")
    seen = cars.select(
        "date", "state", "price", F.lag("date").over(by_car).alias("_seen_before"), F.lag("price").over(by_car).alias("_price_before"),
        F.lead("date").over(by_car).alias("_seen_after"),
    ).join(F.broadcast(calendar), "date")
    stayed = F.coalesce(F.col("_seen_before") == F.col("_day_before"), F.lit(False))
    repriced = stayed & ~F.col("price").eqNullSafe(F.col("_price_before"))
    present = seen.groupBy("date", "state").agg(
        F.count("*").alias("cars"), F.avg("price").alias("mean_price"), F.count_if(~stayed).alias("arrived"),
        F.count_if(repriced).alias("repriced"))
    gone = seen.filter("_day_after is not null and not _seen_after <=> _day_after").groupBy(
        F.col("_day_after").alias("date"), "state").agg(F.count("*").alias("departed"))
    days = F.array(*[F.lit(r["date"]) for r in dates.collect()]).cast("array<date>")
    every = staged.select("state").distinct().select(F.explode(days).alias("date"), "state")
    total = (
        every.unionByName(present, allowMissingColumns=True).unionByName(gone, allowMissingColumns=True)
        .groupBy("date", "state")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("cars", "arrived", "departed", "repriced")], F.max("mean_price").alias("mean_price"))
    )
    compared = F.col("_day_before").isNotNull()
    return total.join(F.broadcast(calendar), "date").select(
        "date", "state", "cars", "mean_price", *[F.when(compared, F.col(c)).alias(c) for c in ("arrived", "departed", "repriced")])


def value_retention(listings: DataFrame) -> DataFrame:
    """Share of its price that each model keeps with every year of age.

    Log prices are fitted on the model year by least squares, with a level of its own for each
    variant and one slope for the model.  Distance is left out on purpose, as older cars have
    usually been driven further.  NULL where no variant has listings of two different years.
    """
    log_price, year = F.log(F.col("price").cast("double")), F.col("year").cast("double")
    variants = listings.filter("price > 0").groupBy("car_model", "type").agg(
        F.count("*").alias("n"), F.covar_pop(year, log_price).alias("together"), F.var_pop(year).alias("spread"),
        (F.min("year") < F.max("year")).alias("ages"))
    slope = F.sum(F.when(F.col("ages"), F.col("n") * F.col("together"))) / F.sum(F.when(F.col("ages"), F.col("n") * F.col("spread")))
    return variants.groupBy("car_model").agg(F.sum("n").alias("listings"), F.exp(-slope).alias("yearly_retention"))


def price_per_distance(listings: DataFrame) -> DataFrame:
    """Exact quartiles of the price per 1,000 km driven, for each model; cars that were never driven are left out.

    Nearly every car has a ratio of its own, so the quartiles are narrowed down instead of
    holding all ratios of a model in one task.
    """
    ratio = F.col("price").cast("double") * 1000 / F.col("odometer")
    quartiles = exact_quantiles(listings.filter("odometer > 0"), ratio, [0.25, 0.5, 0.75], ["car_model"])
    return quartiles.select("car_model", "n", *[F.col("quantiles")[i].alias(p) for i, p in enumerate(("p25", "p50", "p75"))])


def weekly_variety(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """How many different cars and places the new listings of the 7 days up to each date came from."""
    keys = ["car_key", "location_key"]
    dates = date_dim.select("date_key", "date").filter("date is not null")
    counts = trailing_distinct_counts(key_bitmaps(fact.join(dates, "date_key"), "date", keys), keys, days=7)
    return dates.join(counts, "date", "left").select(
        "date", F.coalesce("car_key", F.lit(0)).alias("cars"), F.coalesce("location_key", F.lit(0)).alias("locations"))
