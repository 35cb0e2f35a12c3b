"""Row-value checks.  Each returns the violating rows and passes when empty.

A predicate that evaluates to NULL passes, because ``filter(~p)`` drops rows
where ``p`` is NULL; the set-membership and within-record checks state where
NULL fails instead.  Every check is one filter over a scan; the ``violates_*``
predicates let :func:`rule_violations` evaluate many rules in a single scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Unicode white space, newlines and no-break spaces included.
TRIM_LEADING = r"(?U)^\s+"
TRIM_TRAILING = r"(?U)\s+$"
_REGEX_FLAGS = set("ims")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _where(df: DataFrame, row_condition) -> DataFrame:
    if row_condition is None:
        return df
    return df.filter(F.expr(row_condition) if isinstance(row_condition, str) else row_condition)


def between(value: Column, min_value=None, max_value=None, strictly: bool = False) -> Column:
    """Bounds test; at least one bound is required; inclusive unless ``strictly``."""
    if min_value is None and max_value is None:
        raise ValueError("give min_value, max_value or both")
    parts = []
    if min_value is not None:
        parts.append(value > F.lit(min_value) if strictly else value >= F.lit(min_value))
    if max_value is not None:
        parts.append(value < F.lit(max_value) if strictly else value <= F.lit(max_value))
    return reduce(lambda a, b: a & b, parts)


def expression_is_true(df: DataFrame, expression, row_condition=None) -> DataFrame:
    """Rows where the expression is false (NULL passes)."""
    expr = F.expr(expression) if isinstance(expression, str) else expression
    return _where(df, row_condition).filter(~expr)


def values_between(df: DataFrame, column, min_value=None, max_value=None, strictly=False, row_condition=None) -> DataFrame:
    return _where(df, row_condition).filter(~between(_col(column), min_value, max_value, strictly))


def accepted_range(df: DataFrame, column, min_value=None, max_value=None, inclusive: bool = True) -> DataFrame:
    """Whole rows outside the accepted range; with no bounds nothing fails."""
    if min_value is None and max_value is None:
        return df.limit(0)
    return df.filter(~between(_col(column), min_value, max_value, strictly=not inclusive))


def values_null(df: DataFrame, column, row_condition=None) -> DataFrame:
    """Rows where the value is present (the column must be NULL)."""
    return _where(df, row_condition).filter(_col(column).isNotNull())


def values_not_null(df: DataFrame, column, row_condition=None) -> DataFrame:
    """Rows where the value is missing."""
    return _where(df, row_condition).filter(_col(column).isNull())


def values_in_set(df: DataFrame, column, values: list, row_condition=None) -> DataFrame:
    """Rows whose value is outside the set; NULL fails."""
    return _where(df, row_condition).filter(~F.coalesce(_col(column).isin(values), F.lit(False)))


def values_not_in_set(df: DataFrame, column, values: list, row_condition=None) -> DataFrame:
    """Rows whose value is inside the forbidden set; NULL passes."""
    return _where(df, row_condition).filter(_col(column).isin(values))


def not_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Distinct forbidden values present, with how many rows carry each."""
    return df.filter(F.col(column).isin(values)).groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))


def trim_unicode(value: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(value, TRIM_LEADING, ""), TRIM_TRAILING, "")


def not_empty_string(df: DataFrame, column, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose value is '' (after trimming all Unicode white space); NULL passes."""
    value = _col(column)
    if trim_whitespace:
        value = trim_unicode(value)
    return df.filter(value == F.lit(""))


def value_lengths_between(df: DataFrame, column, min_value=None, max_value=None, strictly=False, row_condition=None) -> DataFrame:
    """Rows whose length in characters is out of bounds."""
    return _where(df, row_condition).filter(~between(F.char_length(_col(column)), min_value, max_value, strictly))


def value_lengths_equal(df: DataFrame, column, value: int, row_condition=None) -> DataFrame:
    return _where(df, row_condition).filter(F.char_length(_col(column)) != F.lit(value))


def regex_matches(column, regex: str, flags: str = "") -> Column:
    """Java regex search anywhere in the value, with inline flags ``i``, ``m`` and ``s``."""
    unknown = set(flags) - _REGEX_FLAGS
    if unknown:
        raise ValueError(f"unsupported regex flags: {''.join(sorted(unknown))}")
    prefix = f"(?{flags})" if flags else ""
    return _col(column).rlike(prefix + regex)


def match_regex(df: DataFrame, column, regex: str, row_condition=None, flags: str = "") -> DataFrame:
    """Rows with no match of the pattern anywhere in the value."""
    return _where(df, row_condition).filter(~regex_matches(column, regex, flags))


def not_match_regex(df: DataFrame, column, regex: str, row_condition=None, flags: str = "") -> DataFrame:
    """Rows where the pattern matches."""
    return _where(df, row_condition).filter(regex_matches(column, regex, flags))


def _fold(preds: list[Column], how: str) -> Column:
    if how == "any":
        return reduce(lambda a, b: a | b, preds)
    if how == "all":
        return reduce(lambda a, b: a & b, preds)
    raise ValueError("match_on must be 'any' or 'all'")


def match_regex_list(df, column, regexes: list[str], match_on="any", row_condition=None, flags="") -> DataFrame:
    """``any``: no pattern matches.  ``all``: at least one pattern does not match."""
    return _where(df, row_condition).filter(~_fold([regex_matches(column, r, flags) for r in regexes], match_on))


def not_match_regex_list(df, column, regexes: list[str], match_on="any", row_condition=None, flags="") -> DataFrame:
    """``any``: every pattern matches (the list form fails only then).  ``all``: some pattern matches."""
    misses = [~regex_matches(column, r, flags) for r in regexes]
    return _where(df, row_condition).filter(~_fold(misses, match_on))


def match_like(df, column, pattern: str, row_condition=None) -> DataFrame:
    return _where(df, row_condition).filter(~_col(column).like(pattern))


def not_match_like(df, column, pattern: str, row_condition=None) -> DataFrame:
    return _where(df, row_condition).filter(_col(column).like(pattern))


def match_like_list(df, column, patterns: list[str], match_on="any", row_condition=None) -> DataFrame:
    return _where(df, row_condition).filter(~_fold([_col(column).like(p) for p in patterns], match_on))


def not_match_like_list(df, column, patterns: list[str], match_on="any", row_condition=None) -> DataFrame:
    misses = [~_col(column).like(p) for p in patterns]
    return _where(df, row_condition).filter(~_fold(misses, match_on))


def pair_greater(df, column_a, column_b, or_equal: bool = False, row_condition=None) -> DataFrame:
    """Rows where A is not above B (or not at least B)."""
    a, b = _col(column_a), _col(column_b)
    return _where(df, row_condition).filter(~(a >= b if or_equal else a > b))


def pair_equal(df, column_a, column_b, row_condition=None) -> DataFrame:
    return _where(df, row_condition).filter(~(_col(column_a) == _col(column_b)))


def pair_in_set(df, column_a, column_b, pairs: list[tuple], row_condition=None) -> DataFrame:
    """Rows whose (A, B) pair is not listed."""
    a, b = _col(column_a), _col(column_b)
    listed = _fold([(a == F.lit(x)) & (b == F.lit(y)) for x, y in pairs], "any")
    return _where(df, row_condition).filter(~listed)


def unique_within_record(df, columns: list[str], ignore_row_if: str = "all_values_are_missing", row_condition=None) -> DataFrame:
    """Rows whose selected columns do not hold pairwise distinct non-NULL values (a NULL fails)."""
    cols = [F.col(c) for c in columns]
    if ignore_row_if == "all_values_are_missing":
        skip = reduce(lambda a, b: a & b, [c.isNull() for c in cols])
    elif ignore_row_if == "any_value_is_missing":
        skip = reduce(lambda a, b: a | b, [c.isNull() for c in cols])
    else:
        raise ValueError("ignore_row_if must be all_values_are_missing or any_value_is_missing")
    distinct = F.size(F.array_distinct(F.array_compact(F.array(*cols))))
    return _where(df, row_condition).filter(~skip & (distinct < F.lit(len(columns))))


def rule_violations(df: DataFrame, rules: dict[str, Column], tag: str = "rule") -> DataFrame:
    """Evaluate several row rules in one pass: one output row per (row, violated rule).

    Each rule is a violation predicate; a NULL predicate is not a violation.
    The input is scanned once however many rules there are, instead of once
    per rule.
    """
    names = F.array(*[F.when(pred, F.lit(name)) for name, pred in rules.items()])
    return df.select(F.explode(F.array_compact(names)).alias(tag), *df.columns)


def violates_regex(column, regex: str, flags: str = "") -> Column:
    """No match anywhere in the value."""
    return ~regex_matches(column, regex, flags)


def violates_not_regex(column, regex: str, flags: str = "") -> Column:
    return regex_matches(column, regex, flags)


def violates_regex_list(column, regexes: list[str], match_on: str = "any", flags: str = "") -> Column:
    return ~_fold([regex_matches(column, r, flags) for r in regexes], match_on)


def violates_not_regex_list(column, regexes: list[str], match_on: str = "any", flags: str = "") -> Column:
    return ~_fold([~regex_matches(column, r, flags) for r in regexes], match_on)


def violates_like(column, pattern: str) -> Column:
    return ~_col(column).like(pattern)


def violates_not_like(column, pattern: str) -> Column:
    return _col(column).like(pattern)


def violates_like_list(column, patterns: list[str], match_on: str = "any") -> Column:
    return ~_fold([_col(column).like(p) for p in patterns], match_on)


def violates_empty_string(column, trim_whitespace: bool = True) -> Column:
    value = trim_unicode(_col(column)) if trim_whitespace else _col(column)
    return value == F.lit("")


def violates_length_between(column, min_value=None, max_value=None, strictly=False) -> Column:
    return ~between(F.char_length(_col(column)), min_value, max_value, strictly)


def violates_length_equal(column, value: int) -> Column:
    return F.char_length(_col(column)) != F.lit(value)


def violates_pair_greater(column_a, column_b, or_equal: bool = False) -> Column:
    a, b = _col(column_a), _col(column_b)
    return ~(a >= b if or_equal else a > b)


def violates_pair_equal(column_a, column_b) -> Column:
    return ~(_col(column_a) == _col(column_b))


def violates_pair_in_set(column_a, column_b, pairs: list[tuple]) -> Column:
    a, b = _col(column_a), _col(column_b)
    return ~_fold([(a == F.lit(x)) & (b == F.lit(y)) for x, y in pairs], "any")
