"""Order, sequence, range, freshness and time-series anomaly checks.

Checks that compare a row with its predecessor sort the table by range, groups
first, and look back within each range.  Only the first row of a range needs the
last one of the range before, which is carried over.  So a group that holds most
rows is spread over many tasks, and so is a table without groups.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlot.checks.rows import _where
from carlot.session import shared_dir


def with_predecessor(df: DataFrame, order: list[Column], columns: list[str], group_by: list[str] | None = None) -> DataFrame:
    """Add ``prev_<c>`` holding each row's predecessor's value under ``order``, within its group."""
    shared_dir(df.sparkSession)
    groups = group_by or []
    whole = [*[F.col(g).asc() for g in groups], *order]
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    looked_at = F.struct(*[F.col(c).alias(f"g{i}") for i, c in enumerate(groups)], *[F.col(c).alias(f"v{i}") for i, c in enumerate(columns)])
    spread = df.repartitionByRange(ranges, *whole).withColumn("_range", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_range").orderBy(*whole)
    rows = spread.select("*", F.lag(looked_at).over(within).alias("_before"), F.lead(F.lit(1)).over(within).isNull().alias("_last"), looked_at.alias("_own"))
    # One row per range.
    carried = rows.filter("_last").select("_range", F.lag("_own").over(Window.orderBy("_range")).alias("_carried"))
    before = F.coalesce("_before", "_carried")
    same_group = reduce(and_, [before[f"g{i}"].eqNullSafe(F.col(g)) for i, g in enumerate(groups)], before.isNotNull())
    return rows.join(F.broadcast(carried), "_range").select(
        *df.columns, *[F.when(same_group, before[f"v{i}"]).alias(f"prev_{c}") for i, c in enumerate(columns)])


def increasing(df, column: str, sort_column: str | None = None, strictly: bool = True, group_by=None,
               row_condition=None) -> DataFrame:
    """Rows whose value is not above (or, when not strict, below) its predecessor's."""
    order = [F.col(sort_column or column).asc()]
    rows = with_predecessor(_where(df, row_condition), order, [column], group_by)
    cur, prev = F.col(column), F.col(f"prev_{column}")
    ok = cur > prev if strictly else cur >= prev
    return rows.filter(prev.isNotNull() & ~ok).drop(f"prev_{column}")


def decreasing(df, column: str, sort_column: str | None = None, strictly: bool = True, group_by=None,
               row_condition=None) -> DataFrame:
    """Rows whose value is not below its predecessor's (the sort is ascending on ``sort_column``)."""
    order = [F.col(sort_column or column).asc()]
    rows = with_predecessor(_where(df, row_condition), order, [column], group_by)
    cur, prev = F.col(column), F.col(f"prev_{column}")
    ok = cur < prev if strictly else cur <= prev
    return rows.filter(prev.isNotNull() & ~ok).drop(f"prev_{column}")


def sequential_values(df, column: str, interval: int = 1, datepart: str | None = None, group_by=None) -> DataFrame:
    """Rows that are not their predecessor plus ``interval`` (in ``datepart`` units for dates)."""
    rows = with_predecessor(df, [F.col(column).asc()], [column], group_by)
    prev = F.col(f"prev_{column}")
    if datepart is None:
        expected = prev + F.lit(interval)
    elif datepart == "day":
        expected = F.date_add(prev, interval)
    elif datepart == "month":
        expected = F.add_months(prev, interval)
    else:
        expected = F.timestamp_add(datepart.upper(), F.lit(interval), prev)
    return rows.filter(prev.isNotNull() & ~(F.col(column) == expected)).drop(f"prev_{column}")


def mutually_exclusive_ranges(df, lower: str, upper: str, partition_by: list[str] | None = None,
                              gaps: str = "allowed", zero_length_range_allowed: bool = False) -> DataFrame:
    """Ranges that are NULL-bounded, inverted or empty, or that break the rule against the next range.

    Within a partition, ranges are ordered by (lower, upper), equal ranges by their other
    columns, so that the same ones are reported in every run; the next lower
    bound must be at or above the upper bound (``allowed``), equal to it
    (``not_allowed``) or above it (``required``).
    """
    others = [c for c in df.columns if c not in (lower, upper, *(partition_by or []))]
    # In reverse order, the range after a row comes before it.
    order = [F.col(c).desc_nulls_last() for c in (lower, upper, *others)]
    rows = with_predecessor(df.withColumn("_range_no", F.lit(1)), order, [lower, "_range_no"], partition_by).drop("_range_no").withColumnsRenamed(
        {f"prev_{lower}": "_next_lower", "prev__range_no": "_has_next"})
    lo, hi, nxt = F.col(lower), F.col(upper), F.col("_next_lower")
    size_ok = lo <= hi if zero_length_range_allowed else lo < hi
    rule = {"allowed": hi <= nxt, "not_allowed": hi == nxt, "required": hi < nxt}[gaps]
    is_last = F.col("_has_next").isNull()
    ok = lo.isNotNull() & hi.isNotNull() & size_ok & (is_last | F.coalesce(rule, F.lit(False)))
    return rows.filter(~ok).drop("_next_lower", "_has_next")


def _period_ago(as_of, datepart: str, interval: int) -> Column:
    """``as_of`` minus ``interval`` date parts; dates stay dates for whole-day parts."""
    base = F.lit(as_of)
    is_date = isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime)
    if is_date and datepart == "day":
        return F.date_sub(base, interval)
    if is_date and datepart in ("month", "year"):
        return F.add_months(base, -interval * (12 if datepart == "year" else 1))
    return F.timestamp_add(datepart.upper(), F.lit(-interval), base)


def recency(df, field: str, datepart: str, interval: int, as_of, group_by=None, ignore_time_component=False) -> DataFrame:
    """Groups whose latest value is older than ``as_of`` minus the interval; an empty table passes."""
    value = F.to_date(F.col(field)) if ignore_time_component else F.col(field)
    latest = df.groupBy(*(group_by or [])).agg(F.max(value).alias("latest"))
    return latest.filter(F.col("latest") < _period_ago(as_of, datepart, interval))


def recent_data(df, column: str, datepart: str, interval: int, as_of, row_condition=None) -> DataFrame:
    """One row when the latest value not after ``as_of`` is too old; an empty input fails."""
    kept = _where(df, row_condition).filter(F.col(column) <= F.lit(as_of))
    latest = kept.agg(F.coalesce(F.max(column).cast("timestamp"), F.lit("1970-01-01").cast("timestamp")).alias("latest"))
    return latest.filter(F.col("latest") < _period_ago(as_of, datepart, interval).cast("timestamp"))


def grouped_recent_data(df, group_by: list[str], timestamp_column: str, datepart: str, interval: int, as_of,
                        row_condition=None) -> DataFrame:
    """Groups whose latest value not after ``as_of`` is too old; fully filtered groups are not reported."""
    kept = _where(df, row_condition).filter(F.col(timestamp_column) <= F.lit(as_of))
    latest = kept.groupBy(*group_by).agg(F.max(timestamp_column).alias("latest"))
    return latest.filter(F.col("latest") < _period_ago(as_of, datepart, interval))


def data_for_every_period(df, date_col: str, date_part: str = "day", interval: int = 1, row_condition=None,
                          exclusion_condition=None, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Periods (buckets of ``interval`` parts anchored at the start) with no rows; the end is excluded.

    Bounds default to the filtered rows' first and last date.  The expected
    periods are generated from a one-row aggregate with ``sequence``; the
    observed ones are anti-joined away.
    """
    data = _where(df, row_condition).select(F.to_date(F.col(date_col)).alias("_d"))
    bounds = data.agg(F.min("_d").alias("_lo"), F.max("_d").alias("_hi"))
    lo = F.lit(start).cast("date") if start else F.col("_lo")
    hi = F.lit(end).cast("date") if end else F.col("_hi")
    step = {"day": f"{interval} days", "week": f"{7 * interval} days", "month": f"{interval} months",
            "year": f"{12 * interval} months"}[date_part]
    periods = F.when(lo < hi, F.sequence(lo, hi, F.expr(f"interval {step}"))).otherwise(F.array().cast("array<date>"))
    expected = (
        bounds.select(F.explode(periods).alias(f"date_{date_part}"), hi.alias("_end"))
        .filter(F.col(f"date_{date_part}") < F.col("_end"))
        .drop("_end")
    )
    period = F.col(f"date_{date_part}")
    if date_part == "day" and interval == 1:
        observed = data.select(F.col("_d").alias(f"date_{date_part}")).distinct()
        gaps = expected.join(observed, f"date_{date_part}", "left_anti")
    else:
        anchor = bounds.select(lo.alias("_anchor"))
        first = anchor.first()["_anchor"]
        if date_part in ("day", "week"):
            days = interval if date_part == "day" else 7 * interval
            bucket = F.date_add(F.lit(first), (F.floor(F.datediff(F.col("_d"), F.lit(first)) / days) * days).cast("int"))
        else:
            months = interval if date_part == "month" else 12 * interval
            diff = F.floor(F.months_between(F.col("_d"), F.lit(first)) / months) * months
            bucket = F.add_months(F.lit(first), diff.cast("int"))
        observed = data.select(bucket.alias(f"date_{date_part}")).distinct()
        gaps = expected.join(observed, f"date_{date_part}", "left_anti")
    if exclusion_condition is not None:
        gaps = gaps.filter(F.expr(exclusion_condition) if isinstance(exclusion_condition, str) else exclusion_condition)
    return gaps.select(period)


def within_n_stdevs(df, column: str, group_by: list[str], sigma_threshold: float = 3.0) -> DataFrame:
    """Groups whose summed value has |z| above the threshold across groups (sample deviation).

    The mean and deviation are a one-row aggregate of the group sums,
    fetched as two numbers and applied as literals.
    """
    if not group_by:
        raise ValueError("group_by is required: a single total has no spread")
    sums = df.groupBy(*group_by).agg(F.sum(F.col(column)).alias("n"))
    stats = sums.agg(F.avg("n").alias("mean"), F.stddev_samp("n").alias("sd")).first()
    if stats["sd"] is None or stats["sd"] == 0:
        return sums.limit(0).withColumn("z", F.lit(None).cast("double"))
    z = (F.col("n") - F.lit(stats["mean"])) / F.lit(stats["sd"])
    return sums.withColumn("z", z).filter(F.abs(F.col("z")) > F.lit(sigma_threshold))


def within_n_moving_stdevs(
    df: DataFrame,
    column,
    date_column: str,
    as_of: dt.date,
    group_by: list[str] | None = None,
    period: str = "day",
    lookback_periods: int = 1,
    trend_periods: int = 7,
    test_periods: int = 14,
    sigma_threshold: float = 3.0,
    sigma_threshold_upper: float | None = None,
    sigma_threshold_lower: float | None = None,
    take_diffs: bool = True,
    take_logs: bool = True,
) -> DataFrame:
    """Z-score of each period's (log) change against the previous ``trend_periods`` rows.

    Per period: sum the metric, optionally take ``ln`` (a missing or zero sum
    counts as 0), optionally difference it with the value ``lookback_periods``
    rows earlier (missing counts as 0), then compare with the mean and sample
    deviation of the preceding rows.  Only the ``test_periods`` complete
    periods before ``as_of`` are reported.  The windows run over one row per
    period and group.
    """
    group_by = group_by or []
    period_col = F.date_trunc(period, F.col(date_column)).cast("date")
    value = F.col(column) if isinstance(column, str) else column
    sums = df.groupBy(*group_by, period_col.alias("_period")).agg(F.sum(value).alias("_value"))
    metric = F.col("_value")
    if take_logs:
        metric = F.when(metric > 0, F.ln(metric)).otherwise(F.lit(0.0))
    ordered = Window.partitionBy(*group_by).orderBy("_period")
    with_metric = sums.withColumn("_metric", metric.cast("double"))
    if take_diffs:
        with_metric = with_metric.withColumn(
            "_metric", F.col("_metric") - F.coalesce(F.lag("_metric", lookback_periods).over(ordered), F.lit(0.0))
        )
    trend = ordered.rowsBetween(-trend_periods, -1)
    scored = with_metric.select(
        "*",
        F.avg("_metric").over(trend).alias("_mean"),
        F.stddev_samp("_metric").over(trend).alias("_sd"),
    ).withColumn(
        "z", F.when(F.col("_sd").isNotNull() & (F.col("_sd") != 0), (F.col("_metric") - F.col("_mean")) / F.col("_sd"))
    )
    upper = sigma_threshold_upper if sigma_threshold_upper is not None else sigma_threshold
    lower = sigma_threshold_lower if sigma_threshold_lower is not None else sigma_threshold
    as_of_lit = F.lit(as_of).cast("date")
    first_test = F.date_sub(as_of_lit, test_periods) if period == "day" else F.add_months(as_of_lit, -test_periods)
    window = (F.col("_period") >= first_test) & (F.col("_period") < as_of_lit)
    outlier = (F.col("z") > F.lit(upper)) | (F.col("z") < F.lit(-lower))
    return scored.filter(window & outlier).select(
        *group_by, F.col("_period").alias("period"), F.col("_value").alias("value"), F.col("_metric").alias("diff"), "z"
    )
