"""Market queries on small made-up listings with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from carlot.operators import market

STAGED = "date date, price long, odometer long, year long, car_model string, type string, suburb string, state string"


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def rows(spark, listed):
    return spark.createDataFrame([(day(d), price, km, 2020, model, "SX", suburb, state) for d, price, km, model, suburb, state in listed], STAGED)


def test_price_outliers(spark):
    usual = [(1, 10_000 + i % 2, i, "A", "X", "NSW") for i in range(30)]
    odd = rows(spark, [*usual, (2, 90_000, 99, "A", "X", "NSW"), (1, 5, 1, "B", "X", "NSW"), (1, 7, 1, "C", "X", "NSW"), (1, 7, 2, "C", "X", "NSW")])
    found = market.price_outliers(odd).collect()
    assert [(r.price, r.odometer) for r in found] == [(90_000, 99)]
    assert found[0].mean_price == pytest.approx((10_000 * 30 + 15 + 90_000) / 31)
    assert found[0].z == pytest.approx(5.3882, abs=1e-3)


def test_supply_trend(spark):
    # 1 January 2024 is a Monday, so its week starts on 31 December 2023.
    listed = [(0, 1, 1, "A", "X", "NSW"), (8, 2, 1, "A", "X", "NSW"), (2, 1, 2, "A", "X", "NSW"), (7, 1, 3, "A", "X", "NSW"),
              (8, 1, 4, "A", "X", "NSW"), (9, 9, 4, "A", "X", "NSW"), (21, 1, 5, "A", "X", "NSW")]
    found = {r.week_start: tuple(r)[4:] for r in market.supply_trend(rows(spark, listed)).collect()}
    assert found == {day(-1): (1, None, None), day(6): (2, 1, 1), day(20): (1, 0, 1)}


def test_state_price_index(spark):
    listed = [(0, 100, 1, "A", "X", "NSW"), (1, 300, 2, "A", "X", "NSW"), (0, 100, 1, "B", "X", "NSW"),
              (7, 220, 1, "A", "X", "NSW"), (7, 5000, 1, "C", "X", "NSW"), (21, 9, 1, "D", "X", "NSW"), (7, 0, 1, "A", "X", "VIC")]
    found = sorted(market.state_price_index(rows(spark, listed)).collect())
    assert [(r.week_start, r.basket_cars, r.mean_price, r.previous_mean_price) for r in found] == [
        (day(-1), 0, None, None), (day(6), 1, 220.0, 200.0), (day(20), 0, None, None)]
    assert [r.price_index for r in found] == [pytest.approx(x) for x in (100, 110, 110)]
