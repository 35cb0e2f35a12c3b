"""A hand-worked two-snapshot load: staging, dimension growth, fact inserts, replays and the wide table.

All listing rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carlot.jobs.load import apply_snapshot, build_warehouse, load_gazetteer, rebuild_wide_table
from carlot.operators.staging import stage_listings
from carlot.plans.context import built_warehouse
from carlot.plans.pipeline import warehouse_before
from carlot.schemas import GAZETTEER_SCHEMA, RAW_LISTING_SCHEMA
from carlot.session import scratch_path
from carlot.sources.tables import read_gazetteer, read_listing_cards
from carlot.storage import Warehouse

GAZETTEER = [
    (1, "SYDNEY", "NSW", -33.87, 151.21),
    (2, "SYDNEY", "NSW", -33.86, 151.20),
    (3, "PERTH", "WA", -31.95, 115.86),
    (4, "HOBART", "TAS", -42.88, 147.33),
]

SNAPSHOT_A = [
    ("2024-01-10", "$20,000", "50,000km", "2019", "Corolla Ascent", "Ascent", "Sydney", "NSW"),
    ("2024-01-10", "$20,000", "50,000km", "2019", "Corolla Ascent", "Ascent", "SYDNEY", "NSW"),
    ("2024-01-10", "$24,000", "30,000km", "2019", "Corolla SX", "SX", "Perth", "WA"),
    ("2024-01-10", "$60,000", "90,000km", "2018", "Land Cruiser Prado GXL (4x4)", "GXL (4x4)", "Perth", "WA"),
    ("2024-01-10", "$15,000", "80,000km", "2016", "Yaris", "", "Sydney", "NSW"),
    ("2024-01-10", "For Auction", "70,000km", "2016", "Yaris", "", "Sydney", "NSW"),
    ("2024-01-10", None, "70,000km", "2016", "Yaris", "", "Sydney", "NSW"),
    ("2024-01-10", "$14,000", "N/A", "2016", "Yaris", "", "Sydney", "NSW"),
    ("2024-01-10", "$30,000", "10,000km", "2021", "Camry SL", "SL", "(Hobart)", "TAS"),
]

SNAPSHOT_B = [
    ("2024-02-15", "$20,000", "50,000km", "2019", "Corolla Ascent", "Ascent", "Sydney", "NSW"),
    ("2024-02-15", "$19,000", "30,000km", "2019", "Corolla SX", "SX", "Perth", "WA"),
]


def counts(wh: Warehouse) -> tuple:
    return tuple(
        wh.table(name).count()
        for name in ("listings_staging", "locations_staging", "date_dim", "car_dim", "location_dim", "listing_fact")
    )


@pytest.fixture()
def warehouse(spark):
    wh = Warehouse(spark, scratch_path(spark, "golden"))
    load_gazetteer(wh, spark.createDataFrame(GAZETTEER, GAZETTEER_SCHEMA))
    return wh


def test_staged_values(spark):
    staged = stage_listings(spark.createDataFrame(SNAPSHOT_A, RAW_LISTING_SCHEMA), on_error="quarantine").rows
    rows = {(r.car_model, r.type, r.suburb) for r in staged.collect()}
    assert rows == {
        ("COROLLA ", "ASCENT", "SYDNEY"),
        ("COROLLA ", "SX", "PERTH"),
        ("LANDCRUISER", "GXL 4X4", "PERTH"),
        ("YARIS", "NOT SPECIFIED", "SYDNEY"),
        ("CAMRY ", "SL", "HOBART"),
    }


def test_two_snapshots_and_a_replay(spark, warehouse):
    a = spark.createDataFrame(SNAPSHOT_A, RAW_LISTING_SCHEMA)
    b = spark.createDataFrame(SNAPSHOT_B, RAW_LISTING_SCHEMA)
    apply_snapshot(warehouse, a, dt.date(2024, 1, 10))
    assert counts(warehouse) == (5, 2, 1, 5, 2, 4)
    keys_after_a = sorted(tuple(r) for r in warehouse.table("car_dim").collect())
    apply_snapshot(warehouse, b, dt.date(2024, 2, 15))
    assert counts(warehouse) == (2, 2, 2, 5, 2, 5)
    added = apply_snapshot(warehouse, b, dt.date(2024, 2, 15)).new_facts
    assert added.count() == 0
    assert counts(warehouse) == (2, 2, 2, 5, 2, 5)
    assert sorted(tuple(r) for r in warehouse.table("car_dim").collect()) == keys_after_a
    assert sorted(r.car_key for r in warehouse.table("car_dim").collect()) == [1, 2, 3, 4, 5]


def test_wide_table_cutoff_is_inclusive(spark, warehouse):
    apply_snapshot(warehouse, spark.createDataFrame(SNAPSHOT_A, RAW_LISTING_SCHEMA), dt.date(2024, 1, 10))
    obt = rebuild_wide_table(warehouse, dt.date(2024, 1, 10))
    assert obt.count() == 4
    corolla = obt.filter((F.col("year") == 2019) & (F.col("car_model") == "COROLLA "))
    assert {(r.state, r.avg_price_national, r.avg_price_state) for r in corolla.collect()} == {
        ("NSW", 22000.0, 20000.0),
        ("WA", 22000.0, 24000.0),
    }
    apply_snapshot(warehouse, spark.createDataFrame(SNAPSHOT_B, RAW_LISTING_SCHEMA), dt.date(2024, 2, 15))
    obt = rebuild_wide_table(warehouse, dt.date(2024, 4, 10))
    assert obt.count() == 5
    corolla = obt.filter((F.col("year") == 2019) & (F.col("car_model") == "COROLLA "))
    assert {(r.state, r.avg_price_national, r.avg_price_state) for r in corolla.collect()} == {
        ("NSW", 21000.0, 20000.0),
        ("WA", 21000.0, 21500.0),
    }
    obt = rebuild_wide_table(warehouse, dt.date(2024, 4, 11))
    assert [(r.price, r.avg_price_national, r.avg_price_state) for r in obt.collect()] == [(19000, 19000.0, 19000.0)]


def test_staging_does_not_sort_the_cards(spark):
    staged = stage_listings(spark.createDataFrame(SNAPSHOT_A, RAW_LISTING_SCHEMA), on_error="quarantine")
    plan = staged.combined._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_unparseable_price_fails_by_default_and_is_quarantined_on_request(spark):
    bad = SNAPSHOT_A[:1] + [("2024-01-10", "POA", "1,000km", "2019", "Corolla SX", "SX", "Perth", "WA")]
    raw = spark.createDataFrame(bad, RAW_LISTING_SCHEMA)
    with pytest.raises(Exception, match="does not parse"):
        stage_listings(raw, on_error="fail").rows.collect()
    staged = stage_listings(raw, on_error="quarantine")
    assert staged.rows.count() == 1
    assert [(r.price, r.reason, r.n_rows) for r in staged.quarantine.collect()] == [("POA", "price", 1)]


def test_late_snapshot_only_adds_unseen_listings(spark, warehouse):
    apply_snapshot(warehouse, spark.createDataFrame(SNAPSHOT_B, RAW_LISTING_SCHEMA), dt.date(2024, 2, 15))
    first_dates = {r.price: r.date_key for r in warehouse.table("listing_fact").collect()}
    apply_snapshot(warehouse, spark.createDataFrame(SNAPSHOT_A, RAW_LISTING_SCHEMA), dt.date(2024, 2, 15))
    after = {(r.price, r.odometer): r.date_key for r in warehouse.table("listing_fact").collect()}
    assert after[(20000, 50000)] == first_dates[20000]
    assert after[(19000, 30000)] == first_dates[19000]
    assert len(after) == 5


def test_model_aliases_and_trim_are_options(spark):
    raw = spark.createDataFrame(SNAPSHOT_A[:1] + [SNAPSHOT_A[3]], RAW_LISTING_SCHEMA)
    trimmed = stage_listings(raw, on_error="quarantine", trim_model=True, aliases={}).rows
    assert sorted(r.car_model for r in trimmed.collect()) == ["COROLLA", "LAND CRUISER PRADO"]


def test_key_prefix_equals_loading_only_earlier_days(spark, small_dir):
    day = dt.date(2024, 6, 10)
    prefix = warehouse_before(spark, built_warehouse(spark, small_dir), day)
    earlier = Warehouse(spark, scratch_path(spark, "earlier-days"))
    cards = read_listing_cards(spark, small_dir).filter(F.col("date") < day.isoformat())
    build_warehouse(earlier, cards, read_gazetteer(spark, small_dir), day, run_tests=False)
    for name in ("date_dim", "car_dim", "location_dim", "listing_fact"):
        got = sorted((tuple(r) for r in prefix.table(name).collect()), key=repr)
        want = sorted((tuple(r) for r in earlier.table(name).collect()), key=repr)
        assert got == want, name
