"""Column builders, relative dates, spines and the smaller check forms, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carlot.checks import aggregates as G
from carlot.checks import reconcile as X
from carlot.checks import timeseries as O
from carlot.checks.schema import column_count_between, column_count_equal
from carlot.functions import calendars as K
from carlot.functions import columns as C
from carlot.operators.reshape import deduplicate, latest_per_key


def test_distance_and_hash_examples(spark):
    df = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    miles = df.select(C.haversine_miles("a", "b", "c", "d")).first()[0]
    assert round(miles) == 267 and round(miles * C.KM_PER_MILE) == 430
    keys = spark.createDataFrame([("a", "b", "c"), (None, "b", "c")], "x string, y string, z string")
    got = [r[0] for r in keys.select(C.hash_key("x", "y", "z")).collect()]
    assert got[0] == "7b193b3d33184464106f41ddf733783b"
    assert got[1] == keys.select(F.md5(F.lit("-b-c"))).first()[0]


def test_safe_arithmetic_and_buckets(spark):
    df = spark.createDataFrame([(5, None, 0), (-1, 2, 4), (200000, 1, 2)], "p int, q int, r int")
    got = df.select(C.safe_add("p", "q"), C.safe_subtract("p", "q"), C.safe_divide("p", "r"),
                    C.equal_width_bucket("p", 0, 200000, 20), C.log_natural("p")).collect()
    assert [tuple(r)[:4] for r in got] == [(5, 5, None, 1), (1, -3, -0.25, 0), (200001, 199999, 100000.0, 21)]
    assert got[1][4] is None


def test_epochs_and_time_zones(spark):
    df = spark.createDataFrame([(1_719_705_600,)], "s bigint")
    row = df.select(
        C.from_epoch("s").alias("ts"),
        C.from_epoch(F.col("s") * 1000, "milliseconds").alias("ms"),
        C.convert_time_zone(F.lit("2024-06-30 00:00:00").cast("timestamp_ntz"), "Australia/Sydney").alias("syd"),
        C.local_wall_time(C.from_epoch("s"), "Australia/Sydney").alias("local"),
        C.epoch_seconds(C.from_epoch("s")).alias("back"),
    ).first()
    assert row.back == 1_719_705_600
    assert row.syd == dt.datetime(2024, 6, 30, 10, 0) and row.local == dt.datetime(2024, 6, 30, 10, 0)
    assert 0.0 <= spark.range(1).select(C.random_uniform(7)).first()[0] < 1.0


def test_relative_dates(spark):
    as_of = dt.date(2024, 3, 31)
    row = spark.range(1).select(
        K.n_days_ago(1, as_of), K.n_days_away(1, as_of), K.n_weeks_ago(1, as_of), K.n_weeks_away(1, as_of),
        K.n_months_ago(1, as_of), K.n_months_away(1, as_of), K.last_month_name(as_of), K.next_month_number(as_of),
        K.last_month_number(as_of), K.next_month_name(as_of, short=False),
        K.date_part("year", F.lit(as_of)), K.today_in("Australia/Sydney", "2024-03-31 20:00:00"),
    ).first()
    assert tuple(row) == (
        dt.date(2024, 3, 30), dt.date(2024, 4, 1), dt.date(2024, 3, 24), dt.date(2024, 4, 7),
        dt.date(2024, 2, 1), dt.date(2024, 4, 1), "Feb", 4, 2, "April", 2024, dt.date(2024, 4, 1),
    )


def test_base_dates(spark):
    between = K.base_dates(spark, dt.date(2024, 1, 10), dt.date(2024, 1, 1), dt.date(2024, 1, 4))
    assert [r[0] for r in between.collect()] == [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    recent = K.base_dates(spark, dt.date(2024, 1, 10), n_dateparts=2)
    assert [r[0].date() for r in recent.collect()] == [dt.date(2024, 1, d) for d in (8, 9, 10)]


def test_small_check_forms(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(1, True), (2, False)], "k int, ok boolean")
    assert [r.key for r in X.relationships_where(child, "k", parent, "k", to_condition=F.col("ok")).collect()] == [2]
    other = spark.createDataFrame([(1,)], "k int")
    assert X.row_count_equal_other(child, other, factor=3).count() == 0
    assert X.row_count_equal_other(child, other, factor=2).count() == 1
    assert [r.n_rows for r in G.row_count_between(child, 1, 2).collect()] == [3]
    assert column_count_between(parent, 1, 2) and not column_count_between(parent, 3)
    assert column_count_equal(parent, parent) and not column_count_equal(parent, child)
    stamps = spark.createDataFrame([("a", dt.date(2024, 6, 20)), ("b", dt.date(2024, 6, 29)), ("b", dt.date(2024, 7, 9))],
                                   "g string, d date")
    assert [r.g for r in O.recency(stamps, "d", "day", 2, dt.date(2024, 6, 30), ["g"]).collect()] == ["a"]
    assert O.recent_data(stamps, "d", "day", 2, dt.date(2024, 6, 30)).count() == 0
    assert O.recent_data(stamps.limit(0), "d", "day", 2, dt.date(2024, 6, 30)).count() == 1


def test_latest_row_per_key_two_ways(spark):
    df = spark.createDataFrame([("f", 1, 10, "old"), ("f", 1, 20, "new"), ("g", 1, 5, None)],
                               "file string, line int, ms int, text string")
    window_form = deduplicate(df, ["file", "line"], [F.col("ms").desc()])
    aggregate_form = latest_per_key(df, ["file", "line"], "ms")
    expected = [("f", 1, 20, "new"), ("g", 1, 5, None)]
    assert sorted((tuple(r) for r in window_form.collect()), key=repr) == sorted(expected, key=repr)
    assert sorted((tuple(r) for r in aggregate_form.collect()), key=repr) == sorted(expected, key=repr)
