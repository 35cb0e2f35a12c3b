"""Schema contract: compare a table's actual columns with its declared contract.

The comparison reads only metadata (``df.schema``), so it scans no data; the
findings come back as a small DataFrame that feeds the quality report.
Rules: ``missing`` (declared, absent), ``undeclared`` (present, not
declared), ``type``, ``position`` (1-based) and ``count``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FINDING_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("expected", T.StringType()),
        T.StructField("actual", T.StringType()),
    ]
)

# Declared type names that mean the same Spark type.
TYPE_ALIASES = {"int64": "bigint", "long": "bigint", "float64": "double", "str": "string", "timestamp_ltz": "timestamp"}


def _type_name(data_type: T.DataType) -> str:
    return data_type.simpleString()


def schema_findings(table_name: str, df: DataFrame, contract: list[tuple[str, str]], transform=str.upper) -> list[tuple]:
    """Drift findings of one table as plain tuples."""
    actual = [(transform(f.name), _type_name(f.dataType)) for f in df.schema.fields]
    declared = [(transform(name), TYPE_ALIASES.get(t.lower(), t.lower())) for name, t in contract]
    actual_pos = {name: (i + 1, t) for i, (name, t) in enumerate(actual)}
    declared_pos = {name: (i + 1, t) for i, (name, t) in enumerate(declared)}
    out = []
    for name, (pos, want) in declared_pos.items():
        if name not in actual_pos:
            out.append((table_name, "missing", name, want, None))
            continue
        have_pos, have = actual_pos[name]
        if have != want:
            out.append((table_name, "type", name, want, have))
        if have_pos != pos:
            out.append((table_name, "position", name, str(pos), str(have_pos)))
    for name, (pos, have) in actual_pos.items():
        if name not in declared_pos:
            out.append((table_name, "undeclared", name, None, have))
    if len(actual) != len(declared):
        out.append((table_name, "count", None, str(len(declared)), str(len(actual))))
    return out


def schema_drift(spark: SparkSession, tables: dict[str, DataFrame], contracts: dict[str, list[tuple[str, str]]]) -> DataFrame:
    """Every drift finding across tables; no finding gives no row."""
    rows = []
    for name, df in tables.items():
        rows.extend(schema_findings(name, df, contracts[name]))
    return spark.createDataFrame(rows, FINDING_SCHEMA)


def export_obstacles(table_name: str, df: DataFrame, forbidden: set[str], allowed_types: set[str]) -> list[tuple]:
    """Columns that must not leave the warehouse, as (table, rule, column, actual type).

    Rule ``forbidden``: the name, upper-cased, is in ``forbidden``.  Rule ``type``: the type is not
    in ``allowed_types``.
    """
    found = []
    for field in df.schema.fields:
        name, actual = field.name.upper(), _type_name(field.dataType)
        if name in forbidden:
            found.append((table_name, "forbidden", name, actual))
        if actual not in allowed_types:
            found.append((table_name, "type", name, actual))
    return found


def column_count_between(df: DataFrame, min_value: int | None = None, max_value: int | None = None) -> bool:
    n = len(df.columns)
    return (min_value is None or n >= min_value) and (max_value is None or n <= max_value)


def column_count_equal(df: DataFrame, other: DataFrame) -> bool:
    """True when two tables have the same number of columns."""
    return len(df.columns) == len(other.columns)
