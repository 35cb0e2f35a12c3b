"""Core data tests and the report that turns them into pass/warn/error rows.

A check returns violating rows and passes when there are none.  The report
evaluates every declared test, never stopping at the first failure, and fuses
all not-null tests of one table into a single aggregate over one scan.
"""

from __future__ import annotations

import operator
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Repeated non-NULL values of ``column`` with their ``n_records``."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Repeated tuples of ``columns`` (NULLs group together) with their ``n_records``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records")).filter(F.col("n_records") > 1)


def type_mismatches(df: DataFrame, expected: dict[str, str]) -> list[tuple[str, str, str | None]]:
    """(column, expected, actual) for every declared column whose type differs; metadata only."""
    actual = {f.name.lower(): f.dataType.simpleString() for f in df.schema.fields}
    out = []
    for column, want in expected.items():
        have = actual.get(column.lower())
        if have is not None and have != want:
            out.append((column, want, have))
    return out


def scan_measures(not_null: list[str], ranges: dict[str, tuple[float, float]] | None = None) -> dict[str, F.Column]:
    """Failures of the tests that one look at each row decides, as aggregates named after their test."""
    return {f"not_null:{c}": F.count_if(F.col(c).isNull()) for c in not_null} | {
        f"accepted_range:{c}": F.count_if(~F.col(c).between(lo, hi)) for c, (lo, hi) in (ranges or {}).items()}


@dataclass
class TableTests:
    """Declared tests of one table (model).

    ``stored_types`` are the types in the table's files; without them the types of ``df`` are
    tested, which a declared schema may have imposed on reading.  ``measured`` holds the counts of
    :func:`scan_measures` where they were taken while the table was written; these tests then
    read nothing.
    """

    model: str
    df: DataFrame
    not_null: list[str] = field(default_factory=list)
    types: dict[str, str] = field(default_factory=dict)
    stored_types: dict[str, str] | None = None
    unique: list[str] = field(default_factory=list)
    unique_combinations: list[list[str]] = field(default_factory=list)
    ranges: dict[str, tuple[float, float]] = field(default_factory=dict)
    measured: dict[str, int] | None = None

    def failure_counts(self) -> DataFrame:
        """One row per test: (model, test, failures)."""
        spark = self.df.sparkSession
        parts: list[DataFrame] = []
        measures = scan_measures(self.not_null, self.ranges)
        if measures and self.measured is not None and self.measured.keys() >= measures.keys():
            parts.append(spark.createDataFrame([(self.model, test, self.measured[test]) for test in measures], _COUNT_SCHEMA))
        elif measures:
            counts = self.df.agg(*[count.alias(f"_m{i}") for i, count in enumerate(measures.values())])
            stacked = F.array(*[F.struct(F.lit(test).alias("test"), F.col(f"_m{i}").alias("failures")) for i, test in enumerate(measures)])
            parts.append(counts.select(F.explode(stacked).alias("_t")).select(F.lit(self.model).alias("model"), "_t.test", "_t.failures"))
        if self.types:
            if self.stored_types is None:
                bad = {c for c, _, _ in type_mismatches(self.df, self.types)}
            else:
                bad = {c for c, want in self.types.items() if self.stored_types.get(c.lower()) != want}
            rows = [(self.model, f"type:{c}", 1 if c in bad else 0) for c in self.types]
            parts.append(spark.createDataFrame(rows, _COUNT_SCHEMA))
        for c in self.unique:
            parts.append(_count_rows(unique(self.df, c), self.model, f"unique:{c}"))
        for combo in self.unique_combinations:
            parts.append(_count_rows(unique_combination(self.df, combo), self.model, "unique_combination:" + ",".join(combo)))
        result = parts[0]
        for part in parts[1:]:
            result = result.unionByName(part)
        return result


_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("test", T.StringType()),
        T.StructField("failures", T.LongType()),
    ]
)


def _count_rows(violations: DataFrame, model: str, test: str) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(test).alias("test"), F.col("failures").cast("bigint")
    )


_THRESHOLD = re.compile(r"^\s*(==|=|!=|<>|>=|<=|>|<)\s*(-?\d+)\s*$")
_OPS = {"==": operator.eq, "=": operator.eq, "!=": operator.ne, "<>": operator.ne, ">=": operator.ge,
        "<=": operator.le, ">": operator.gt, "<": operator.lt}


def threshold_column(spec: str, failures) -> F.Column:
    """Turn a threshold such as ``'!= 0'`` or ``'> 10'`` into a boolean column."""
    match = _THRESHOLD.match(spec)
    if not match:
        raise ValueError(f"bad threshold {spec!r}")
    op, value = match.group(1), int(match.group(2))
    return _OPS[op](failures, F.lit(value))


def quality_report(
    tables: list[TableTests],
    warn_if: str = "!= 0",
    error_if: str = "!= 0",
    overrides: dict[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Per test: failures, should_warn and should_error.

    ``overrides`` maps ``"model/test"`` to its own ``(warn_if, error_if)``.
    """
    overrides = overrides or {}
    counts = tables[0].failure_counts()
    for t in tables[1:]:
        counts = counts.unionByName(t.failure_counts())
    failures = F.col("failures")
    warn = threshold_column(warn_if, failures)
    error = threshold_column(error_if, failures)
    name = F.concat_ws("/", "model", "test")
    for key, (w, e) in overrides.items():
        warn = F.when(name == F.lit(key), threshold_column(w, failures)).otherwise(warn)
        error = F.when(name == F.lit(key), threshold_column(e, failures)).otherwise(error)
    return counts.select("model", "test", "failures", warn.alias("should_warn"), error.alias("should_error"))


class DataQualityError(RuntimeError):
    """A data test crossed its error threshold."""


def enforce(report: DataFrame) -> list:
    """Collect the (small) report and raise if any test should error."""
    rows = report.collect()
    bad = [r for r in rows if r["should_error"]]
    if bad:
        detail = ", ".join(f"{r['model']}/{r['test']}={r['failures']}" for r in bad)
        raise DataQualityError(f"data tests failed: {detail}")
    return rows

