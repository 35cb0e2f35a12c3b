"""Table reshaping: pivot, unpivot, union by name, projection helpers, ranking.

All are single DataFrame expressions planned by Catalyst; none moves data
through the driver.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlot.session import shared_dir

_COMPARE = {"=": operator.eq, "!=": operator.ne, "<>": operator.ne, ">": operator.gt, ">=": operator.ge,
            "<": operator.lt, "<=": operator.le}
_AGGREGATES = {"sum": F.sum, "avg": F.avg, "count": F.count, "min": F.min, "max": F.max}


def pivot(
    df: DataFrame,
    group_by: list[str],
    column: str,
    values: list,
    agg: str = "sum",
    cmp: str = "=",
    then_value=1,
    else_value=0,
    prefix: str = "",
    suffix: str = "",
    distinct: bool = False,
) -> DataFrame:
    """One conditional aggregate per value: ``agg(case when column cmp value then then_value else else_value)``.

    Non-matching rows contribute ``else_value``, which also counts for ``avg``
    and ``count``.  All values are computed in one aggregation.
    """
    fn = _AGGREGATES[agg]
    exprs = []
    for value in values:
        cond = _COMPARE[cmp](F.col(column), F.lit(value))
        case = F.when(cond, F.lit(then_value)).otherwise(F.lit(else_value))
        if distinct:
            case = F.count_distinct(case) if agg == "count" else fn(case)
        else:
            case = fn(case)
        exprs.append(case.alias(f"{prefix}{value}{suffix}"))
    return df.groupBy(*group_by).agg(*exprs)


def unpivot(
    df: DataFrame,
    keep: list[str],
    remove: list[str] | None = None,
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
    lower_field_names: bool = True,
) -> DataFrame:
    """Wide to long: every column not kept or removed becomes (field_name, value) rows.

    ``keep`` columns stay as identifiers, ``remove`` columns are dropped and
    NULL values are kept.  Values are cast to ``cast_to`` first.
    """
    remove = remove or []
    keep_lower = {c.lower() for c in keep}
    remove_lower = {c.lower() for c in remove}
    value_cols = [c for c in df.columns if c.lower() not in keep_lower | remove_lower]
    casted = df.select(*keep, *[F.col(c).cast(cast_to).alias(c.lower() if lower_field_names else c) for c in value_cols])
    names = [c.lower() if lower_field_names else c for c in value_cols]
    return casted.unpivot(keep, names, field_name, value_name)


def union_relations(
    relations: list[DataFrame],
    names: list[str],
    source_column_name: str | None = "_source",
    column_override: dict[str, str] | None = None,
    include: list[str] | None = None,
    exclude: list[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """``UNION ALL`` by column name over the superset of columns, in first-seen order.

    A column a relation lacks is NULL; each column takes the type it has in the
    first relation that holds it unless ``column_override`` names one; the
    source column names the relation each row came from.  ``where`` filters every
    relation by its own columns before the union.
    """
    if include and exclude:
        raise ValueError("pass include or exclude, not both")
    types: dict[str, T.DataType] = {}
    order: list[str] = []
    for rel in relations:
        for f in rel.schema.fields:
            if f.name not in types:
                types[f.name] = f.dataType
                order.append(f.name)
    if include:
        order = [c for c in order if c in include]
    if exclude:
        order = [c for c in order if c not in exclude]
    override = column_override or {}
    aligned = []
    for rel, name in zip(relations, names):
        rel = rel if where is None else rel.filter(where)
        cols = []
        for c in order:
            target = override.get(c, types[c])
            value = F.col(c) if c in rel.columns else F.lit(None)
            cols.append(value.cast(target).alias(c))
        if source_column_name:
            cols.append(F.lit(name).alias(source_column_name))
        aligned.append(rel.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), aligned)


def star(df: DataFrame, except_columns: list[str] | None = None, prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns but the excepted ones (matched case-insensitively), renamed with a prefix and suffix."""
    skip = {c.lower() for c in (except_columns or [])}
    return df.select(*[F.col(c).alias(f"{prefix}{c}{suffix}") for c in df.columns if c.lower() not in skip])


def blank_to_null(df: DataFrame) -> DataFrame:
    """Empty strings become NULL in every string column; other columns are unchanged."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(F.nullif(F.col(f.name), F.lit("")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def deduplicate(df: DataFrame, partition_by: list[str], order_by: list[Column]) -> DataFrame:
    """First row per key under an ordering.  Rows with NULLs are kept.

    Planned as a window with a per-group limit of one row.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_per_key(df: DataFrame, keys: list[str], order_column: str) -> DataFrame:
    """Row with the largest ``order_column`` per key, as an aggregate.

    ``max_by`` over a struct is combined map-side, so a key repeated many
    times never gathers its rows in one task (unlike a ranking window).
    """
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order_column))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others]).select(*df.columns)


def ranked(df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number in a total order, without a single-partition window.

    The rows are range-partitioned on the order, numbered within each range
    and shifted by the row counts of the earlier ranges (a table with one row
    per range, broadcast back).  The range-partitioned rows are checkpointed to
    the shared folder so that the numbering and the counts see the same
    partitions even if a task is recomputed.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local = spread.withColumn("_pos", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = spread.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_part", "_pos", "_offset")
    )


def value_frequencies(
    df: DataFrame, column: str, where: Column | None = None, max_records: int | None = None
) -> DataFrame:
    """Distinct values of ``column`` with their row counts, ranked by count then value.

    NULL counts as one value.  ``max_records`` keeps only the top of the
    ranking; by default every value is returned.
    """
    if where is not None:
        df = df.filter(where)
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("value").asc_nulls_first()]
    if max_records is not None:
        w = Window.orderBy(*order)
        return (
            counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= max_records)
            .select("rank", "value", "n")
        )
    return ranked(counts, order).select(F.col("rank").cast("int").alias("rank"), "value", "n")


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Rows ``generated_number`` = 1..upper_bound; a non-positive bound is an error."""
    if upper_bound <= 0:
        raise ValueError("upper_bound must be positive")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))
