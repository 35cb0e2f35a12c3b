"""Exact distinct counts that add up over days.

Distinct counts of single days cannot be summed to those of a week.  Bitmaps of the keys
can be merged: a day's keys are stored once, as one small bitmap per column and block of
keys, and any period is counted from the bitmaps of its days, without reading the rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_bitmaps(rows: DataFrame, period: str, keys: list[str]) -> DataFrame:
    """The keys that occur in each period: ``period``, ``column``, ``block``, ``members``.

    ``keys`` are columns of numbers counted up from 1, such as those of dimensions.  NULL keys
    are left out.  Bitmaps of new periods can be appended to stored ones; those of one period
    that arrive in parts are merged when they are counted.
    """
    entries = F.explode(F.array(*[F.struct(F.lit(k).alias("column"), F.col(k).cast("long").alias("key")) for k in keys]))
    return (
        rows.select(F.col(period).alias("period"), entries.alias("entry")).select("period", "entry.*").filter("key is not null")
        .groupBy("period", "column", F.bitmap_bucket_number("key").alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("key")).alias("members"))
    )


def trailing_distinct_counts(bitmaps: DataFrame, keys: list[str], days: int) -> DataFrame:
    """Distinct keys over the ``days`` days up to each date: ``date`` and one count per column.

    The bitmaps' periods are dates.  There is a row for every date on which a window with any key ends.
    """
    ends = F.explode(F.sequence("period", F.date_add("period", days - 1), F.expr("interval 1 day"))).alias("date")
    merged = bitmaps.select("column", "block", "members", ends).groupBy("date", "column", "block").agg(
        F.bitmap_count(F.bitmap_or_agg("members")).alias("n"))
    return merged.groupBy("date").agg(*[
        F.coalesce(F.sum(F.when(F.col("column") == k, F.col("n"))), F.lit(0)).cast("long").alias(k) for k in keys])
