"""Distinct counts from merged bitmaps against counting the rows."""

import datetime as dt
import random

from carlot.operators.distincts import key_bitmaps, trailing_distinct_counts


def test_days_stored_apart_count_like_one_table(spark):
    pick = random.Random(4)
    start = dt.date(2024, 2, 27)
    rows = [(start + dt.timedelta(pick.choice([0, 1, 2, 5])), pick.choice([1, 2, 32768, 32769, 70000, None]), pick.randint(1, 40)) for _ in range(60)]
    table = spark.createDataFrame(rows, "day date, car long, place int")
    parts = [key_bitmaps(table.filter(f"place % 2 = {i}"), "day", ["car", "place"]) for i in (0, 1)]
    found = {r["date"]: (r["car"], r["place"]) for r in trailing_distinct_counts(parts[0].union(parts[1]), ["car", "place"], 3).collect()}
    for date, counts in found.items():
        inside = [r for r in rows if dt.timedelta(0) <= date - r[0] < dt.timedelta(3)]
        assert counts == (len({r[1] for r in inside} - {None}), len({r[2] for r in inside}))
    assert len(found) == 8


def test_no_rows(spark):
    table = spark.createDataFrame([], "day date, car long")
    assert trailing_distinct_counts(key_bitmaps(table, "day", ["car"]), ["car"], 7).collect() == []
