"""Valuation, suburb repair and arrival counts on small made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from carlot.functions import calendars
from carlot.operators.activity import arrivals_per_period
from carlot.operators.reshape import union_relations
from carlot.operators.suburbs import suggest_suburbs
from carlot.operators.valuation import fair_prices, nearby_prices

WIDE = ("year long, car_model string, type string, suburb string, state string, price long, odometer long, "
        "geolocation struct<longitude: double, latitude: double>, avg_price_national double")


def test_fair_prices_equal_a_full_regression(spark):
    rng = np.random.default_rng(1)
    rows = [(int(rng.integers(2010, 2020)), "A", str(i % 3), "X", "NSW", int(rng.integers(5_000, 50_000)), int(rng.integers(0, 200_000)), None, 1.0)
            for i in range(40)]
    rows += [(2020, "B", "alone", "X", "NSW", 9_000, 5, None, 1.0), (2020, "B", "free", "X", "NSW", 0, 5, None, 1.0)]
    found = {tuple(r)[:7]: r for r in fair_prices(spark.createDataFrame(rows, WIDE)).collect()}
    priced = [r for r in rows if r[5] > 0]
    variants = sorted({r[1:3] for r in priced})
    inputs = np.array([[r[0] - 2015, r[6] / 1e5, *[r[1:3] == v for v in variants]] for r in priced], float)
    fitted = inputs @ np.linalg.lstsq(inputs, np.log([r[5] for r in priced]), rcond=None)[0]
    assert len(found) == len(priced)
    for row, value in zip(priced, fitted):
        assert found[row[:7]].fair_price == pytest.approx(math.exp(value))
    assert found[(2020, "B", "alone", "X", "NSW", 9_000, 5)].price_ratio == pytest.approx(1)


def test_fair_prices_without_a_unique_fit(spark):
    rows = [(2000 + i, "A", "x", "X", "NSW", 1000 * (i + 1), 10 * i, None, 1.0) for i in range(2)]
    assert [r.price_ratio for r in fair_prices(spark.createDataFrame(rows, WIDE)).collect()] == [pytest.approx(1)] * 2
    assert fair_prices(spark.createDataFrame([], WIDE)).count() == 0


def test_nearby_prices(spark):
    # One degree of latitude is about 111 km.
    def listing(suburb, state, latitude, price, model="A"):
        return (2020, model, "x", suburb, state, price, 1, (150.0, latitude), 200.0 if model == "A" else 0.0)

    rows = [listing("P", "NSW", -30.0, 100), listing("P", "NSW", -30.0, 200), listing("Q", "QLD", -29.2, 600), listing("R", "QLD", -28.4, 900),
            listing("S", "QLD", None, 50), listing("Q", "QLD", -29.2, 0, "B")]
    found = {(r.suburb, r.car_model): (r.nearby_listings, r.nearby_mean_price, r.price_ratio) for r in nearby_prices(spark.createDataFrame(rows, WIDE)).collect()}
    assert found == {("P", "A"): (3, 300.0, 1.5), ("Q", "A"): (4, 450.0, 2.25), ("R", "A"): (2, 750.0, 3.75), ("S", "A"): (1, 50.0, 0.25), ("Q", "B"): (1, 0.0, None)}


def test_suggest_suburbs(spark):
    staged = spark.createDataFrame([("GLEBE", "NSW"), ("GLEB", "NSW"), ("GLEB", "NSW"), ("YASS", "nsw"), ("HAY", "NSW"), ("X", "WA")], "suburb string, state string")
    entries = spark.createDataFrame([(9, "GLEBE", "NSW"), (4, "GLEBY", "NSW"), (5, "YASS", "NSW"), (6, "Hay", "NSW")], "id long, suburb string, state string")
    found = sorted(tuple(r) for r in suggest_suburbs(staged, entries).collect())
    assert found == [("GLEB", "NSW", 2, 4, "GLEBY", "NSW", 1), ("HAY", "NSW", 1, 6, "Hay", "NSW", 0),
                     ("X", "WA", 1, None, None, None, None), ("YASS", "nsw", 1, 5, "YASS", "NSW", 0)]


def test_arrivals_per_period(spark):
    start = calendars.date_spine(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 2), "hour")
    pages = start.filter(F.unix_seconds("date_hour") % 86400 == 3600).select(F.timestamp_micros(F.unix_micros("date_hour") + 59_999_999).alias("fetched_at"))
    lines = spark.createDataFrame([("f", 1704070800000 + 60_000, 1), ("f", 1704070800000 + 60_000, 2), ("f", 1704240000000, 1)], "file_name string, received_ms long, line_no long")
    found = arrivals_per_period(pages, lines).withColumn("s", F.unix_seconds("period_start") - 1704067200).collect()
    assert len(found) == 2 * (24 + 1440)
    assert sorted((r.unit, r.s, r.pages, r.files) for r in found if r.pages or r.files) == [
        ("hour", 3600, 1, 1), ("hour", 2 * 86400, 0, 1), ("minute", 3600, 1, 0), ("minute", 3660, 0, 1), ("minute", 2 * 86400, 0, 1)]


def test_spines_below_a_day(spark):
    minutes = calendars.date_spine(spark, dt.datetime(2024, 2, 28, 23, 58), dt.date(2024, 2, 29), "minute")
    assert [r[0] for r in minutes.select(F.unix_seconds("date_minute")).collect()] == [1709164680, 1709164740]
    assert calendars.base_dates(spark, dt.date(2024, 1, 2), n_dateparts=5, datepart="hour").count() == 29


def test_union_keeps_rows_that_pass_the_filter(spark):
    first, second = spark.range(5), spark.range(3, 8)
    assert sorted(r.id for r in union_relations([first, second], ["a", "b"], where=F.col("id") > 3).collect()) == [4, 4, 5, 6, 7]
