"""Check operators on small frames that hold both passing and violating rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carlot.checks import aggregates as G
from carlot.checks import reconcile as X
from carlot.checks import rows as V
from carlot.checks import timeseries as O
from carlot.checks.core import TableTests, quality_report, scan_measures
from carlot.checks.schema import schema_findings
from carlot.session import scratch_path
from carlot.storage import Warehouse


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_set_membership_null_rules(spark):
    df = spark.createDataFrame([("NSW",), ("nsw",), (None,)], "state string")
    assert rows(V.values_in_set(df, "state", ["NSW"])) == [("nsw",), (None,)]
    assert rows(V.values_not_in_set(df, "state", ["nsw"])) == [("nsw",)]


def test_regex_list_forms(spark):
    df = spark.createDataFrame([("12km",), ("N/A",), ("abc",), (None,)], "odo string")
    assert rows(V.match_regex_list(df, "odo", ["km$", "^N/A$"], "any")) == [("abc",)]
    assert rows(V.not_match_regex_list(df, "odo", ["^[0-9]", "km$"], "any")) == [("12km",)]
    assert rows(V.not_match_regex_list(df, "odo", ["^[0-9]", "km$"], "all")) == [("12km",)]
    assert rows(V.match_regex(df, "odo", "KM$", flags="i")) == [("N/A",), ("abc",)]


def test_within_record_and_pairs(spark):
    df = spark.createDataFrame([("1", "1"), ("1", "2"), ("1", None), (None, None)], "a string, b string")
    assert rows(V.unique_within_record(df, ["a", "b"])) == [("1", "1"), ("1", None)]
    assert rows(V.unique_within_record(df, ["a", "b"], "any_value_is_missing")) == [("1", "1")]
    pairs = spark.createDataFrame([("NT", "GX"), ("NT", "SR"), ("WA", "SR")], "s string, t string")
    assert rows(V.pair_in_set(pairs, "s", "t", [("NT", "GX"), ("WA", "SR")])) == [("NT", "SR")]


def test_trim_counts_unicode_spaces(spark):
    df = spark.createDataFrame([(" \n",), (" x ",), ("",), (None,)], "v string")
    assert len(rows(V.not_empty_string(df, "v"))) == 2


def test_most_common_rank_and_sets(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), ("c",)], "v string")
    assert rows(G.most_common_value_in_set(df, "v", ["b"], top_n=1)) == [("a", 2)]
    assert rows(G.most_common_value_in_set(df, "v", ["a"], top_n=2)) == [("b", 2)]
    assert rows(G.distinct_values_equal_set(df, "v", ["a", "z"])) == [("missing", "z"), ("unexpected", "b"), ("unexpected", "c")]


def test_presence_checks_evaluate_every_group(spark):
    df = spark.createDataFrame([("g1", None), ("g1", None), ("g2", 1), ("g2", 1), ("g3", 1), ("g3", 2)], "g string, v int")
    assert [r.g for r in G.at_least_one(df, "v", ["g"]).collect()] == ["g1"]
    assert [r.g for r in G.not_constant(df, "v", ["g"]).collect()] == ["g2"]
    assert [r.g for r in G.not_null_proportion(df, "v", 0.5, 1.0, ["g"]).collect()] == ["g1"]


def test_casing_ignores_nulls(spark):
    df = spark.createDataFrame([("Perth",), ("PERTH",), ("Hobart",), (None,)], "v string")
    assert rows(G.consistent_casing(df, "v")) == [("perth", "PERTH", 2), ("perth", "Perth", 2)]


def test_reconcile_missing_groups_count_zero(spark):
    a = spark.createDataFrame([("x",), ("x",), (None,)], "k string")
    b = spark.createDataFrame([("x",), ("y",), (None,)], "k string")
    got = rows(X.equal_rowcount(a, b, ["k"]).select("k", "failures"))
    assert got == [("x", 1), ("y", 1)]
    assert rows(X.fewer_rows_than(a, b, ["k"]).select("k", "failures")) == [("x", 2), (None, 1)]
    assert rows(X.equality(a, b)) == [("b_minus_a", "y")]


def test_ranges_and_sequences(spark):
    d = dt.date
    df = spark.createDataFrame(
        [("p", d(2024, 1, 1), d(2024, 1, 5)), ("p", d(2024, 1, 4), d(2024, 1, 6)), ("p", d(2024, 1, 9), d(2024, 1, 9)),
         ("q", d(2024, 1, 1), None)],
        "k string, lo date, hi date",
    )
    bad = rows(O.mutually_exclusive_ranges(df, "lo", "hi", ["k"]))
    assert [(r[0], r[1]) for r in bad] == [("p", d(2024, 1, 1)), ("p", d(2024, 1, 9)), ("q", d(2024, 1, 1))]
    seq = spark.createDataFrame([(1,), (2,), (4,), (5,)], "n int")
    assert rows(O.sequential_values(seq, "n")) == [(4,)]
    assert rows(O.increasing(seq, "n")) == []


def test_moving_zscore_flags_a_jump(spark):
    days = [(dt.date(2024, 6, 1) + dt.timedelta(days=i), 100 + (i % 2)) for i in range(29)]
    days.append((dt.date(2024, 6, 30), 1000))
    df = spark.createDataFrame(days, "day date, n int")
    out = O.within_n_moving_stdevs(df, "n", "day", dt.date(2024, 7, 1))
    assert [r.period for r in out.collect()] == [dt.date(2024, 6, 30)]


def test_schema_findings(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "id bigint, Name string, extra double")
    found = schema_findings("t", df, [("id", "int64"), ("name", "string"), ("missing", "string")])
    assert sorted(found, key=repr) == sorted([
        ("t", "missing", "MISSING", "string", None),
        ("t", "undeclared", "EXTRA", None, "double"),
    ], key=repr)


def test_report_thresholds(spark):
    df = spark.createDataFrame([(1,), (None,), (2,), (2,)], "k int")
    report = quality_report([TableTests("t", df, not_null=["k"], unique=["k"])],
                            overrides={"t/not_null:k": ("> 5", "> 5")})
    got = {r.test: (r.failures, r.should_warn, r.should_error) for r in report.collect()}
    assert got == {"not_null:k": (1, False, False), "unique:k": (1, True, True)}


def test_stat_checks(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", 10)], "g string, v int")
    assert rows(G.stat_between(df, "v", "median", 0, 5, group_by=["g"])) == [("b", 10.0)]
    assert rows(G.stat_between(df, "v", "stdev", None, 1, group_by=["g"])) == [("a", 1.4142135623730951)]
    assert rows(G.row_count_equal(df, 2, ["g"])) == [("b", 1)]
    with_w = df.withColumn("w", F.lit(1))
    assert rows(G.multicolumn_sum_equal(with_w, ["v", "w"], 17)) == []
    assert rows(G.multicolumn_sum_equal(with_w, ["v", "w"], 18)) == [(17, 18)]


def test_ungrouped_ranges_use_distributed_numbering(spark):
    d = dt.date
    df = spark.createDataFrame(
        [(d(2024, 1, 1), d(2024, 1, 5)), (d(2024, 1, 4), d(2024, 1, 6)), (d(2024, 1, 9), d(2024, 1, 9)),
         (d(2024, 1, 10), d(2024, 1, 12))],
        "lo date, hi date",
    )
    assert rows(O.mutually_exclusive_ranges(df, "lo", "hi")) == [
        (d(2024, 1, 1), d(2024, 1, 5)), (d(2024, 1, 9), d(2024, 1, 9))]
    assert rows(O.mutually_exclusive_ranges(df, "lo", "hi", gaps="required", zero_length_range_allowed=True)) == [
        (d(2024, 1, 1), d(2024, 1, 5))]


def test_range_and_null_checks_and_their_opposites(spark):
    df = spark.createDataFrame([(1, "ab"), (5, "xb"), (None, "cd")], "n long, s string")
    assert rows(V.values_between(df, "n", 2, 9)) == [(1, "ab")]
    assert rows(V.values_between(df, "n", 1, strictly=True)) == [(1, "ab")]
    assert rows(V.values_null(df, "n")) == [(1, "ab"), (5, "xb")]
    assert rows(V.not_match_like_list(df, "s", ["a%", "%b"], match_on="all")) == [(1, "ab"), (5, "xb")]
    assert rows(V.not_match_like_list(df, "s", ["a%", "%b"], match_on="any")) == [(1, "ab")]


def test_equality_shuffles_only_buckets_that_differ(spark):
    """NULLs, repeated rows and columns in another order; one row differs on each side."""
    a = spark.range(3000).select((F.col("id") % 1000).alias("n"), F.when(F.col("id") % 7 > 0, F.col("id") % 1000).cast("string").alias("s"))
    b = a.select("s", "n").filter("n <> 5").union(spark.createDataFrame([("new", 5)], "s string, n long"))
    differing = a.filter("n = 5").distinct().count()
    assert len(rows(X.equality(a, b, ["n", "s"]))) == differing + 1
    assert rows(X.equality(a, a.distinct())) == []
    assert rows(X.equality(spark.createDataFrame([(None, "x")], "a string, b string"), spark.createDataFrame([("x", None)], "a string, b string"))) == [
        ("a_minus_b", None, "x"), ("b_minus_a", "x", None)]


@pytest.mark.parametrize("groups", [None, ["g"]])
def test_predecessors_cross_range_borders(spark, groups):
    """One group holds most rows, so it spans several ranges."""
    df = spark.range(500).selectExpr("if(id < 480, 'big', if(id < 490, 'small', null)) as g", "id as n")
    found = O.with_predecessor(df.repartition(7), [F.col("n").asc()], ["n"], groups).collect()
    starts = {0, 480, 490} if groups else ({0})
    assert {r["n"]: r["prev_n"] for r in found} == {n: None if n in starts else n - 1 for n in range(500)}


def test_equal_ranges_are_reported_alike_in_every_run(spark):
    spans = spark.createDataFrame([("k", 1, 5, price) for price in (30, 10, 20)], "k string, lo int, hi int, price int")
    for parts in (1, 3):
        assert rows(O.mutually_exclusive_ranges(spans.repartition(parts), "lo", "hi", ["k"])) == [("k", 1, 5, 10), ("k", 1, 5, 20)]


def test_counts_taken_while_writing_need_no_scan(spark):
    wh = Warehouse(spark, scratch_path(spark, "measured"))
    df = spark.createDataFrame([(1, None), (99, "x"), (None, None)], "n long, s string")
    declared = {"not_null": ["n", "s"], "ranges": {"n": (0, 50)}}
    wh.replace(df, "t", measures=scan_measures(declared["not_null"], declared["ranges"]))
    unreadable = df.filter(F.raise_error(F.lit("read again")).isNull())
    expected = [("t", "accepted_range:n", 1), ("t", "not_null:n", 1), ("t", "not_null:s", 2)]
    assert rows(TableTests("t", unreadable, measured=wh.measured("t"), **declared).failure_counts()) == expected
    assert rows(TableTests("t", df, **declared).failure_counts()) == expected
    wh.append(df, "t")
    assert wh.measured("t") is None
