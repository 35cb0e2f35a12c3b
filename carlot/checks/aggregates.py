"""Aggregate checks: statistics, distinct counts, value sets, uniqueness, presence.

Grouped checks are ``groupBy().agg()`` with partial (map-side) aggregation,
so a dominant group does not gather its rows in one task.  Each returns the
violating groups (or values) and passes when empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlot.checks.rows import _where, between


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def statistic(column, stat: str, quantile: float | None = None) -> Column:
    """An aggregate of one column by name."""
    c = _col(column)
    if stat == "min":
        return F.min(c)
    if stat == "max":
        return F.max(c)
    if stat == "sum":
        return F.sum(c)
    if stat == "mean":
        return F.avg(c)
    if stat == "stdev":
        return F.stddev_samp(c)
    if stat == "median":
        return F.percentile(c, F.lit(0.5))
    if stat == "quantile":
        return F.percentile(c, F.lit(quantile))
    if stat == "unique_count":
        return F.count_distinct(c)
    if stat == "unique_proportion":
        return F.try_divide(F.count_distinct(c), F.count(c))
    raise ValueError(f"unknown statistic {stat}")


def aggregate_between(
    df: DataFrame,
    aggregate: Column,
    min_value=None,
    max_value=None,
    strictly: bool = False,
    group_by: list[str] | None = None,
    row_condition=None,
    value_name: str = "value",
) -> DataFrame:
    """Groups (or the whole table) whose aggregate is out of bounds; a NULL aggregate passes."""
    grouped = _where(df, row_condition).groupBy(*(group_by or [])).agg(aggregate.alias(value_name))
    return grouped.filter(~between(F.col(value_name), min_value, max_value, strictly))


def aggregate_is_true(
    df: DataFrame, aggregate: Column, predicate, group_by: list[str] | None = None, row_condition=None,
    value_name: str = "value",
) -> DataFrame:
    """Groups whose aggregate fails ``predicate(value_column)``; NULL passes."""
    grouped = _where(df, row_condition).groupBy(*(group_by or [])).agg(aggregate.alias(value_name))
    return grouped.filter(~predicate(F.col(value_name)))


def stat_between(df, column, stat, min_value=None, max_value=None, strictly=False, group_by=None, row_condition=None,
                 quantile=None) -> DataFrame:
    return aggregate_between(df, statistic(column, stat, quantile), min_value, max_value, strictly, group_by, row_condition)


def distinct_count_equal(df, column, value: int, group_by=None, row_condition=None) -> DataFrame:
    return aggregate_is_true(df, F.count_distinct(_col(column)), lambda v: v == F.lit(value), group_by, row_condition)


def distinct_count_greater_than(df, column, value: int, group_by=None, row_condition=None) -> DataFrame:
    return aggregate_is_true(df, F.count_distinct(_col(column)), lambda v: v > F.lit(value), group_by, row_condition)


def distinct_count_less_than(df, column, value: int, group_by=None, row_condition=None) -> DataFrame:
    return aggregate_is_true(df, F.count_distinct(_col(column)), lambda v: v < F.lit(value), group_by, row_condition)


def _value_set(df: DataFrame, values: list, name: str) -> DataFrame:
    spark = df.sparkSession
    field = df.schema[name]
    return spark.createDataFrame([(v,) for v in values], f"{name} {field.dataType.simpleString()}")


def distinct_values_in_set(df, column: str, values: list, row_condition=None) -> DataFrame:
    """Distinct values outside the set, NULL included."""
    present = _where(df, row_condition).select(column).distinct()
    return present.filter(~F.coalesce(F.col(column).isin(values), F.lit(False)))


def distinct_values_contain_set(df, column: str, values: list, row_condition=None) -> DataFrame:
    """Set members missing from the column."""
    present = _where(df, row_condition).select(column).distinct()
    return _value_set(df, values, column).join(present, column, "left_anti")


def distinct_values_equal_set(df, column: str, values: list, row_condition=None) -> DataFrame:
    """Values on one side only, with ``side`` 'unexpected' (in the column) or 'missing' (in the set)."""
    unexpected = distinct_values_in_set(df, column, values, row_condition).select(
        F.lit("unexpected").alias("side"), F.col(column).alias("value")
    )
    missing = distinct_values_contain_set(df, column, values, row_condition).select(
        F.lit("missing").alias("side"), F.col(column).alias("value")
    )
    return unexpected.unionByName(missing)


def most_common_value_in_set(df, column: str, values: list, top_n: int = 1, row_condition=None) -> DataFrame:
    """The value ranked exactly ``top_n`` by frequency (ties by value), if outside the set.

    Ranking runs over one row per distinct value, with a per-partition
    top-n limit before its single exchange.
    """
    counts = _where(df, row_condition).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.col("n").desc(), F.col("value").asc_nulls_first())
    at_rank = counts.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") == top_n)
    return at_rank.filter(~F.coalesce(F.col("value").isin(values), F.lit(False))).select("value", "n")


def compound_unique(df, columns: list[str], ignore_row_if: str = "all_values_are_missing", row_condition=None) -> DataFrame:
    """Repeated tuples with ``n_records``; rows skipped when all (or any) values are missing."""
    how = {"all_values_are_missing": "all", "any_value_is_missing": "any"}[ignore_row_if]
    kept = _where(df, row_condition).dropna(how=how, subset=columns)
    return kept.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records")).filter(F.col("n_records") > 1)


def consistent_casing(df, column: str) -> DataFrame:
    """Spellings that differ from another only by letter case, with the count of spellings in the group.

    NULLs are ignored.
    """
    distinct = df.filter(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct()
    per_lower = distinct.groupBy(F.lower("value").alias("lower_value")).agg(F.count(F.lit(1)).alias("spellings"))
    failing = per_lower.filter(F.col("spellings") > 1)
    return distinct.join(failing, F.lower(distinct["value"]) == failing["lower_value"], "inner").select(
        "lower_value", "value", "spellings"
    )


def at_least_one(df, column: str, group_by: list[str] | None = None) -> DataFrame:
    """Groups with no non-NULL value; every group is evaluated."""
    return aggregate_is_true(df, F.count(F.col(column)), lambda v: v > 0, group_by)


def not_constant(df, column: str, group_by: list[str] | None = None) -> DataFrame:
    """Groups whose non-NULL values have exactly one distinct value; all-NULL groups pass."""
    return aggregate_is_true(df, F.count_distinct(F.col(column)), lambda v: v != 1, group_by)


def not_null_proportion(df, column: str, at_least: float, at_most: float = 1.0, group_by=None) -> DataFrame:
    """Groups whose non-NULL share is outside [at_least, at_most]."""
    share = F.try_divide(F.count(F.col(column)), F.count(F.lit(1)))
    return aggregate_between(df, share, at_least, at_most, False, group_by)


def multicolumn_sum_equal(df, columns: list[str], sum_total, group_by=None, row_condition=None) -> DataFrame:
    """Groups where the sum of the column totals differs from ``sum_total`` (a number or a column total)."""
    total = reduce(lambda a, b: a + b, [F.sum(F.col(c)) for c in columns])
    expected = F.sum(_col(sum_total)) if isinstance(sum_total, (str, Column)) else F.lit(sum_total)
    grouped = _where(df, row_condition).groupBy(*(group_by or [])).agg(
        total.alias("column_total"), expected.alias("expected_total")
    )
    return grouped.filter(~(F.col("column_total") == F.col("expected_total")))


def row_count_between(df, min_value=None, max_value=None, group_by=None, row_condition=None) -> DataFrame:
    return aggregate_between(df, F.count(F.lit(1)), min_value, max_value, False, group_by, row_condition, "n_rows")


def row_count_equal(df, value: int, group_by=None, row_condition=None) -> DataFrame:
    return aggregate_is_true(df, F.count(F.lit(1)), lambda v: v == F.lit(value), group_by, row_condition, "n_rows")
