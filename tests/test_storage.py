"""Warehouse tables: create-if-missing, insert-only merge, partition replacement, size checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carlot.schemas import CAR_DIM_SCHEMA
from carlot.session import scratch_path
from carlot.sources import snapshots
from carlot.sources.tables import read_listing_cards
from carlot.storage import Warehouse


def test_ensure_append_new_and_partitions(spark):
    wh = Warehouse(spark, scratch_path(spark, "storage"))
    assert not wh.exists("car_dim")
    assert wh.ensure("car_dim", CAR_DIM_SCHEMA).count() == 0
    assert wh.exists("car_dim") and wh.ensure("car_dim", CAR_DIM_SCHEMA).count() == 0
    first = spark.createDataFrame([(1, 2019, "COROLLA ", "SX")], CAR_DIM_SCHEMA)
    wh.append_new(first, "car_dim", ["year", "car_model", "type"])
    again = spark.createDataFrame([(9, 2019, "COROLLA ", "SX"), (2, 2020, "YARIS", "ZR")], CAR_DIM_SCHEMA)
    table = wh.append_new(again, "car_dim", ["year", "car_model", "type"])
    assert sorted(tuple(r) for r in table.collect()) == [(1, 2019, "COROLLA ", "SX"), (2, 2020, "YARIS", "ZR")]
    assert wh.size_bytes("car_dim") > 0 and wh.size_bytes("missing") == 0

    days = spark.createDataFrame([("a", "d1"), ("b", "d2")], "v string, day string")
    wh.replace(days, "by_day", partition_by=["day"])
    replaced = wh.replace_partitions(spark.createDataFrame([("c", "d2")], "v string, day string"), "by_day", ["day"])
    assert sorted((r.v, r.day) for r in replaced.collect()) == [("a", "d1"), ("c", "d2")]


def test_a_broken_rewrite_leaves_the_old_rows(spark):
    wh = Warehouse(spark, scratch_path(spark, "rewrite"))
    old = wh.replace(spark.range(5), "numbers")
    failing = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("executor lost"))).otherwise(F.col("id")).cast("long").alias("id"))
    for _ in range(2):
        with pytest.raises(Exception, match="executor lost"):
            wh.replace(failing, "numbers")
        assert {r["id"] for r in Warehouse(spark, wh.root).table("numbers", old.schema).collect()} == set(range(5))
    assert wh.replace(wh.table("numbers", old.schema).filter("id > 2"), "numbers").count() == 2
    assert old.count() == 5


def test_one_snapshot_day_reads_only_its_folder(spark, small_dir):
    cards = read_listing_cards(spark, small_dir)
    folder = scratch_path(spark, "one-day")
    snapshots.write_snapshots(cards, folder)
    day = snapshots.read_snapshot_day(spark, folder, "2024-06-30")
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(day._jdf.queryExecution(), "formatted")
    filters = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert filters and "= 2024-06-30)" in filters[0]
    assert day.count() == cards.filter(F.col("date") == "2024-06-30").count()
