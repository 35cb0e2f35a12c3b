"""Exact quantiles in bounded memory, however many different values a group has.

``percentile`` holds all distinct values of a group in one task.  That is fine for
prices in whole dollars, but not for ratios or distances, where nearly every row has a
value of its own.  Here equal values are counted first, spread over all tasks.  Then
histograms close in on the wanted ranks: each pass counts the values of the ranges that
still hold a rank in equal steps and keeps only the steps with a rank in them, until each
holds a single value.  A task sees at most ``STEPS`` rows per range.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlot.operators.sizing import bounded_broadcast
from carlot.session import shared_dir

STEPS = 1024
BROADCAST_RANGES = 500_000


def exact_quantiles(df: DataFrame, value: str | Column, quantiles: list[float], group_by: list[str] | None = None) -> DataFrame:
    """Interpolated quantiles per group: the group's columns, ``n`` and the array ``quantiles``.

    The numbers equal those of ``percentile``.  ``n`` counts the values that are not NULL;
    a group without any has ``n`` 0 and NULL quantiles.  NaN counts as the largest value.
    NULL is a group like any other.  An empty table gives no row.
    """
    shared_dir(df.sparkSession)
    groups = group_by or []
    key = F.struct(*groups) if groups else F.lit(0)
    number = (F.col(value) if isinstance(value, str) else value).cast("double")
    counted = df.select(key.alias("key"), number.alias("value")).groupBy("key", "value").agg(F.count("value").alias("n")).checkpoint()
    totals = counted.groupBy("key").agg(F.sum("n").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).checkpoint()

    places = [F.lit(q) * (F.col("n") - 1) for q in quantiles]
    ranks = F.array_distinct(F.array(*[rank(place) for place in places for rank in (F.floor, F.ceil)]))
    ranges = totals.filter("n > 0").select("key", F.lit(0).cast("long").alias("below"), ranks.alias("ranks"), "low", "high")
    settled = ranges.filter("low = high")
    ranges = ranges.filter("low != high")
    while not ranges.isEmpty():
        narrowed = _narrow(counted, ranges).checkpoint()
        settled = settled.unionByName(narrowed.filter("low = high"))
        ranges = narrowed.filter("low != high")

    # At most two ranks per quantile.
    at_rank = settled.select("key", F.explode("ranks").alias("rank"), "low").groupBy("key").agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "low"))).alias("at_rank"))
    result = totals.join(at_rank, "key", "left").withColumn("quantiles", F.when(F.col("n") > 0, F.array(*map(_between_ranks, places))))
    return result.select(*[F.col("key")[g].alias(g) for g in groups], "n", "quantiles")


def _narrow(counted: DataFrame, ranges: DataFrame) -> DataFrame:
    """The steps of each range that hold a wanted rank, as ranges from their least to their largest value."""
    inside = counted.join(bounded_broadcast(ranges, BROADCAST_RANGES), "key").filter("value between low and high")
    steps = inside.groupBy("key", "below", "ranks", _step().alias("step")).agg(
        F.sum("n").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    up_to = F.sum("n").over(Window.partitionBy("key", "below").orderBy("step"))
    placed = steps.withColumn("end", F.col("below") + up_to).withColumn("below", F.col("end") - F.col("n"))
    held = F.filter("ranks", lambda rank: (rank >= F.col("below")) & (rank < F.col("end")))
    return placed.select("key", "below", held.alias("ranks"), "low", "high").filter(F.size("ranks") > 0)


def _step() -> Column:
    """Number of the equal step between ``low`` and ``high`` that holds ``value``; infinities and NaN have their own."""
    largest = sys.float_info.max
    value, low, high = F.col("value"), F.greatest("low", F.lit(-largest)), F.least("high", F.lit(largest))
    # Halved where the width of the range itself would overflow.
    scale = F.when(high - low <= largest, 1.0).otherwise(0.5)
    share = F.try_divide(value * scale - low * scale, high * scale - low * scale)
    return (
        F.when(value < -largest, -1).when(F.isnan(value), STEPS + 1).when(value > largest, STEPS)
        .otherwise(F.least(F.floor(share * STEPS), F.lit(STEPS - 1))).cast("int")
    )


def _between_ranks(place: Column) -> Column:
    """The value at a place between two ranks, weighted by how near each is."""
    lower, upper = F.col("at_rank")[F.floor(place)], F.col("at_rank")[F.ceil(place)]
    return F.when(lower == upper, lower).otherwise((F.ceil(place) - place) * lower + (place - F.floor(place)) * upper)
