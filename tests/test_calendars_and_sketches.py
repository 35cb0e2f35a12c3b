"""Calendars, distributed ranking, and the accuracy of the approximate queries."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from carlot.functions import calendars as K
from carlot.operators.keys import number_by_first_seen
from carlot.operators.reshape import ranked, unpivot, union_relations
from carlot.plans import dashboard, enrichment, pipeline


def test_calendar_fields_of_a_known_date(spark):
    df = spark.createDataFrame([(dt.date(2020, 11, 29),)], "date date")
    r = K.calendar_fields(df, "date").first()
    assert (r.day_of_year, r.week_of_year, r.day_of_week, r.iso_day_of_week) == (334, 48, 1, 7)
    assert (r.week_start, r.iso_week_start, r.day_name, r.month_name) == (
        dt.date(2020, 11, 29), dt.date(2020, 11, 23), "Sun", "Nov")


def test_spine_excludes_its_end(spark):
    days = K.date_spine(spark, dt.date(2024, 1, 30), dt.date(2024, 2, 2), "day")
    assert [r.date_day for r in days.collect()] == [dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 2, 1)]
    months = K.date_spine(spark, dt.date(2024, 1, 31), dt.date(2024, 4, 30), "month")
    assert [r.date_month for r in months.collect()] == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]


def test_months_since_counts_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31),)], "d date")
    assert df.select(K.periods_since("d", dt.date(2024, 2, 1), "month")).first()[0] == 1


def test_fiscal_years_close_on_the_nearest_saturday(spark):
    spine = K.date_spine(spark, dt.date(2018, 1, 1), dt.date(2027, 1, 1), "day")
    years = K.fiscal_year_dates(spine, shift_year=0).groupBy("fiscal_year", "year_opens", "year_closes", "weeks_in_year").agg(
        F.count(F.lit(1)).alias("days"), F.max("week").alias("weeks")).collect()
    by_year = {r.fiscal_year: r for r in years}
    assert by_year[2022].year_closes == dt.date(2022, 12, 31) and by_year[2022].weeks == 52
    assert by_year[2023].year_closes == dt.date(2023, 12, 30)
    assert by_year[2020].year_closes == dt.date(2021, 1, 2) and by_year[2020].weeks == 53
    assert all(r.days == 7 * r.weeks == 7 * r.weeks_in_year and r.year_closes.weekday() == 5 for r in years)


def test_retail_periods_of_a_long_year(spark):
    spine = K.date_spine(spark, dt.date(2018, 1, 1), dt.date(2023, 1, 1), "day")
    periods = {r.date: r for r in K.fiscal_periods(spine, shift_year=0).filter("fiscal_year = 2020").collect()}
    first = periods[dt.date(2019, 12, 29)]
    assert (first.quarter, first.period, first.week, first.week_in_period) == (1, 1, 1, 1)
    fifth_week = periods[dt.date(2020, 1, 26)]
    assert (fifth_week.period, fifth_week.week_in_period, fifth_week.period_opens) == (2, 1, dt.date(2020, 1, 26))
    last = periods[dt.date(2021, 1, 2)]
    assert (last.quarter, last.period, last.week, last.week_in_period) == (4, 12, 53, 5)
    assert last.compare_with == dt.date(2020, 1, 4)


def test_date_dimension_around_a_year_boundary(spark):
    days = {r.date: r for r in K.date_dimension(spark, dt.date(2024, 12, 28), dt.date(2025, 1, 2)).collect()}
    assert len(days) == 5
    eve = days[dt.date(2024, 12, 31)]
    assert (eve.weekday, eve.is_weekend, eve.day_before, eve.day_after) == ("Tuesday", False, dt.date(2024, 12, 30), dt.date(2025, 1, 1))
    assert (eve.week.first_day, eve.week.last_day) == (dt.date(2024, 12, 29), dt.date(2025, 1, 4))
    assert tuple(eve.iso_week) == (1, "2025-W01", dt.date(2024, 12, 30), dt.date(2025, 1, 5))
    assert tuple(eve.month) == (12, "December 2024", dt.date(2024, 12, 1), dt.date(2024, 12, 31))
    assert tuple(eve.quarter) == (4, "2024-Q4", dt.date(2024, 10, 1), dt.date(2024, 12, 31))
    assert tuple(eve.year) == (2024, "2024", dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    assert tuple(eve.last_year) == (dt.date(2023, 12, 31), dt.date(2024, 1, 2))
    assert days[dt.date(2024, 12, 28)].is_weekend


def test_dense_keys_follow_first_seen_order(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 2), "b"), (dt.date(2024, 1, 1), "z"), (dt.date(2024, 1, 2), "a"), (dt.date(2024, 1, 1), "c")],
        "first date, name string")
    keyed = number_by_first_seen(df, "first", ["name"], "key", 10)
    assert sorted((r.key, r.name) for r in keyed.collect()) == [(11, "c"), (12, "z"), (13, "a"), (14, "b")]


def test_distributed_ranking_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("n"), F.col("id").cast("string").alias("value"))
    order = [F.col("n").desc(), F.col("value").asc()]
    got = ranked(df, order, partitions=7)
    want = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    assert got.exceptAll(want.select(*got.columns)).count() == 0 and got.count() == 5000


def test_unpivot_and_union_by_name(spark):
    df = spark.createDataFrame([(1, 2, None, "x")], "Price bigint, odometer bigint, year bigint, name string")
    long = unpivot(df, keep=["name"])
    assert sorted(tuple(r) for r in long.collect()) == [("x", "odometer", "2"), ("x", "price", "1"), ("x", "year", None)]
    a = spark.createDataFrame([(1, "a")], "k bigint, v string")
    b = spark.createDataFrame([("b", 2.5)], "v string, w double")
    u = union_relations([a, b], ["a", "b"])
    assert u.columns == ["k", "v", "w", "_source"]
    assert sorted((tuple(r) for r in u.collect()), key=repr) == [(1, "a", None, "a"), (None, "b", 2.5, "b")]


def test_approximate_quantiles_stay_within_rank_error(spark, small_dir):
    obt = pipeline.listings_wide_table(spark, small_dir)
    approx = {r.car_model: r for r in dashboard.approx_price_quantiles(spark, small_dir).collect()}
    prices = {}
    for r in obt.select("car_model", "price").collect():
        prices.setdefault(r.car_model, []).append(r.price)
    for model, values in prices.items():
        values.sort()
        n = len(values)
        for q, got in ((0.5, approx[model].approx_p50), (0.9, approx[model].approx_p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def test_approximate_distinct_within_five_percent(spark, small_dir):
    staged = pipeline.staged_listings(spark, small_dir)
    exact = {r.state: r.n for r in staged.groupBy("state").agg(
        F.count_distinct("year", "car_model", "type", "suburb", "price", "odometer").alias("n")).collect()}
    for r in enrichment.approx_distinct_listings(spark, small_dir).collect():
        assert abs(r.approx_distinct - exact[r.state]) <= 0.05 * exact[r.state]
