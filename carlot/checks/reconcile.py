"""Cross-table reconciliation checks.

Per-group comparisons of two aggregates do not join the two sides: each
side is aggregated, the results are stacked with a side tag and grouped once
more.  That matches groups NULL-safely, counts a group missing on one side as
0, and never needs a full outer join or a cross join of one-row frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot.checks.rows import _where

EQUALITY_BUCKETS = 4096


def _side_values(
    left: DataFrame, left_agg: Column, right: DataFrame, right_agg: Column,
    group_by: list[str] | None, compare_group_by: list[str] | None,
    row_condition=None, compare_row_condition=None,
) -> DataFrame:
    """(group..., left_value, right_value), a missing side counted as 0."""
    group_by = group_by or []
    compare_group_by = compare_group_by or group_by
    if len(compare_group_by) != len(group_by):
        raise ValueError("group_by and compare_group_by need the same number of columns")
    a = _where(left, row_condition).groupBy(*group_by).agg(left_agg.alias("_v")).select(
        *group_by, F.col("_v").alias("_left"), F.lit(None).alias("_right")
    )
    b = _where(right, compare_row_condition).groupBy(
        *[F.col(c).alias(g) for c, g in zip(compare_group_by, group_by)]
    ).agg(right_agg.alias("_v")).select(*group_by, F.lit(None).alias("_left"), F.col("_v").alias("_right"))
    stacked = a.unionByName(b.select(*[F.col(g).cast(a.schema[g].dataType) for g in group_by], "_left", "_right"))
    return stacked.groupBy(*group_by).agg(
        F.coalesce(F.max("_left"), F.lit(0)).alias("left_value"),
        F.coalesce(F.max("_right"), F.lit(0)).alias("right_value"),
    )


def equal_expression(
    left: DataFrame, expression: Column, right: DataFrame, compare_expression: Column | None = None,
    group_by=None, compare_group_by=None, row_condition=None, compare_row_condition=None,
    tolerance: float = 0.0, tolerance_percent: float | None = None,
) -> DataFrame:
    """Groups whose two aggregates differ by more than the tolerance.

    ``tolerance_percent`` is a fraction of the left value.
    """
    values = _side_values(left, expression, right, compare_expression if compare_expression is not None else expression,
                          group_by, compare_group_by, row_condition, compare_row_condition)
    gap = F.abs(F.col("left_value") - F.col("right_value"))
    if tolerance_percent is not None:
        limit = F.abs(F.col("left_value")) * F.lit(tolerance_percent)
    else:
        limit = F.lit(tolerance)
    return values.filter(gap > limit)


def row_count_equal_other(left, right, group_by=None, compare_group_by=None, factor: float = 1,
                          row_condition=None, compare_row_condition=None) -> DataFrame:
    """Groups where the left row count differs from the right count times ``factor``."""
    values = _side_values(left, F.count(F.lit(1)), right, F.count(F.lit(1)), group_by, compare_group_by,
                          row_condition, compare_row_condition)
    return values.filter(F.col("left_value") != F.col("right_value") * F.lit(factor))


def distinct_count_equal_other(left, column, right, compare_column=None, row_condition=None,
                               compare_row_condition=None) -> DataFrame:
    """One row with both distinct counts when they differ; NULLs are not counted."""
    values = _side_values(left, F.count_distinct(F.col(column)), right,
                          F.count_distinct(F.col(compare_column or column)), None, None,
                          row_condition, compare_row_condition)
    return values.filter(F.col("left_value") != F.col("right_value"))


def equal_rowcount(left, right, group_by=None) -> DataFrame:
    """Per group, ``failures`` = |left count - right count|; only groups with failures."""
    values = _side_values(left, F.count(F.lit(1)), right, F.count(F.lit(1)), group_by, None)
    return values.withColumn("failures", F.abs(F.col("left_value") - F.col("right_value"))).filter(F.col("failures") > 0)


def fewer_rows_than(left, right, group_by=None) -> DataFrame:
    """Left must be strictly smaller: ``failures`` = left - right + 1 when left >= right."""
    values = _side_values(left, F.count(F.lit(1)), right, F.count(F.lit(1)), group_by, None)
    failures = F.when(F.col("left_value") >= F.col("right_value"), F.col("left_value") - F.col("right_value") + 1).otherwise(0)
    return values.withColumn("failures", failures).filter(F.col("failures") > 0)


def equality(a: DataFrame, b: DataFrame, columns: list[str] | None = None, buckets: int = EQUALITY_BUCKETS) -> DataFrame:
    """Symmetric set difference tagged ``which_diff``; duplicates are invisible.

    Rows are dealt into buckets by hash, and only buckets whose checksums differ are compared
    row by row.  So two tables that are nearly equal are read twice but hardly shuffled.
    """
    cols = columns or a.columns
    sides = [side.select(*cols).withColumn("_hash", _row_hash(cols)).withColumn("_bucket", F.pmod("_hash", F.lit(buckets))) for side in (a, b)]
    low, high = F.col("_hash").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("_hash", 32)
    sums = [side.groupBy("_bucket").agg(F.count("*").alias("n"), F.sum(low).alias("low"), F.sum(high).alias("high")) for side in sides]
    # At most one row per bucket; equal checksums of both sides meet in one group.
    unequal = sums[0].unionAll(sums[1]).groupBy("_bucket", "n", "low", "high").agg(F.count("*").alias("sides")).filter("sides = 1")
    left, right = (side.join(F.broadcast(unequal.select("_bucket").distinct()), "_bucket", "left_semi").select(*cols) for side in sides)
    return left.subtract(right).withColumn("which_diff", F.lit("a_minus_b")).unionByName(
        right.subtract(left).withColumn("which_diff", F.lit("b_minus_a"))
    ).select("which_diff", *cols)


def _row_hash(columns: list[str]) -> Column:
    """Hash of a row that also tells where its NULLs stand."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull())])


def cardinality_equality(a: DataFrame, column: str, b: DataFrame, field: str) -> DataFrame:
    """(value, count) pairs present on one side only, with ``side`` 'a_only' or 'b_only'."""
    ca = a.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    cb = b.groupBy(F.col(field).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return ca.subtract(cb).withColumn("side", F.lit("a_only")).unionByName(
        cb.subtract(ca).withColumn("side", F.lit("b_only"))
    ).select("side", "value", "n")


def relationships_where(child: DataFrame, column: str, parent: DataFrame, field: str,
                        from_condition=None, to_condition=None) -> DataFrame:
    """Distinct non-NULL child keys without a qualifying parent."""
    keys = _where(child, from_condition).filter(F.col(column).isNotNull()).select(F.col(column).alias("key")).distinct()
    parents = _where(parent, to_condition).select(F.col(field).alias("key"))
    return keys.join(parents, "key", "left_anti")


def relationships_many(child: DataFrame, relations: list[tuple]) -> DataFrame:
    """Several referential checks over one scan of the child.

    ``relations`` holds (name, child_column, parent, parent_column,
    parent_condition).  Returns distinct (relation, key) pairs of non-NULL
    child keys without a qualifying parent.
    """
    keys = (
        child.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("relation"), F.col(column).cast("bigint").alias("key"))
            for name, column, _, _, _ in relations
        ])).alias("_k"))
        .select("_k.relation", "_k.key")
        .filter(F.col("key").isNotNull())
        .distinct()
    )
    parents = None
    for name, _, parent, field, condition in relations:
        part = _where(parent, condition).select(F.lit(name).alias("relation"), F.col(field).cast("bigint").alias("key"))
        parents = part if parents is None else parents.unionByName(part)
    return keys.join(parents, ["relation", "key"], "left_anti")


def side_counts(left: DataFrame, right: DataFrame, group_by: list[str]) -> DataFrame:
    """Row counts per group on both sides (a missing side is 0), computed once for several rules."""
    return _side_values(left, F.count(F.lit(1)), right, F.count(F.lit(1)), group_by, None)
