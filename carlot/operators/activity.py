"""When data arrives: fetched pages and delivered files per hour and minute, quiet periods included."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
UNIT_SECONDS = {"hour": 3_600, "minute": 60}


def _start(second: Column, length: int) -> Column:
    """First second of the UTC period of ``length`` seconds that holds ``second``."""
    return second - F.pmod(second, F.lit(length))


def arrivals_per_period(pages: DataFrame, lines: DataFrame) -> DataFrame:
    """``unit``, ``period_start``, ``pages`` and ``files`` for every period of the UTC days with an arrival.

    A page arrives when it is fetched, a file each time it is delivered, however many lines it
    has.  Arrivals are first counted per minute, so everything after that is small.
    """
    second = F.floor(F.unix_micros("fetched_at") / F.lit(1_000_000))
    fetched = pages.select(second.alias("second"), F.lit(1).alias("page"), F.lit(0).alias("file"))
    delivered = lines.select("file_name", "received_ms").distinct().select(
        F.floor(F.col("received_ms") / F.lit(1_000)).alias("second"), F.lit(0).alias("page"), F.lit(1).alias("file"))
    counts = (
        fetched.unionByName(delivered).filter(F.col("second").isNotNull())
        .groupBy(_start(F.col("second"), UNIT_SECONDS["minute"]).alias("second"))
        .agg(F.sum("page").alias("pages"), F.sum("file").alias("files"))
    )
    days = counts.select(_start(F.col("second"), DAY_SECONDS).alias("day")).distinct()
    return reduce(DataFrame.unionByName, [_filled(counts, days, unit) for unit in UNIT_SECONDS])


def _filled(counts: DataFrame, days: DataFrame, unit: str) -> DataFrame:
    length = UNIT_SECONDS[unit]
    periods = days.select(F.explode(F.sequence("day", F.col("day") + (DAY_SECONDS - length), F.lit(length).cast("long"))).alias("start"))
    busy = counts.groupBy(_start(F.col("second"), length).alias("start")).agg(F.sum("pages").alias("pages"), F.sum("files").alias("files"))
    return periods.join(busy, "start", "left").select(
        F.lit(unit).alias("unit"), F.timestamp_seconds("start").alias("period_start"),
        F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"), F.coalesce("files", F.lit(0)).cast("bigint").alias("files"))
