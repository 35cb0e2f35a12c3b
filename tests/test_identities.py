"""The index of stored facts: what loads read, and recovery after a crash.  All cards are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carlot.jobs import identities, load
from carlot.jobs.identities import FactIndex
from carlot.schemas import RAW_LISTING_SCHEMA
from carlot.session import scratch_path
from carlot.storage import Warehouse

AS_OF = dt.date(2024, 6, 30)
PLACES = [(1, "KENT TOWN", "SA", -34.9, 138.6), (2, "ADELAIDE", "SA", -34.9, 138.6)]


def cards(spark, day: str, kilometres) -> object:
    rows = [(day, "$20,000", f"{km}km", "2020", "Corolla SX", "SX", "Adelaide", "SA") for km in kilometres]
    return spark.createDataFrame(rows, RAW_LISTING_SCHEMA)


@pytest.fixture
def warehouse(spark):
    wh = Warehouse(spark, scratch_path(spark, "index"))
    load.load_gazetteer(wh, spark.createDataFrame(PLACES, "id long, suburb string, state string, latitude double, longitude double"))
    load.load_batch(wh, cards(spark, "2024-05-02", range(1, 6)), AS_OF, run_tests=False)
    return wh


def odometers(wh: Warehouse) -> list[int]:
    return sorted(r["odometer"] for r in wh.table("listing_fact").collect())


def plan_text(df) -> str:
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_loads_read_the_index_and_not_the_facts(spark, warehouse):
    candidates = warehouse.table("work/fact_candidates")
    for small in (True, False):
        unseen = FactIndex(warehouse).unseen(candidates, small)
        plan = plan_text(unseen)
        assert "/fact_identities/" in plan and "/listing_fact/" not in plan
        assert unseen.count() == 0
    # Of the large load's three scans only its own two are shuffled.
    tree = plan.split("\n\n")[0]
    assert tree.count("Exchange") == 2 and tree.count("Scan parquet") == 3
    assert "Bucketed: true" in plan


def test_late_dates_and_replays_add_only_new_facts(spark, warehouse):
    for day, kilometres in (("2024-05-03", [5, 6]), ("2024-05-01", [1, 7]), ("2024-05-03", [5, 6])):
        load.load_batch(warehouse, cards(spark, day, kilometres), AS_OF, run_tests=False)
    assert odometers(warehouse) == [1, 2, 3, 4, 5, 6, 7]
    assert FactIndex(warehouse).rows().count() == 7


@pytest.mark.parametrize("broken", ["facts", "index"])
def test_an_interrupted_append_is_finished_by_the_next_load(spark, warehouse, monkeypatch, broken):
    def crash(*_, **__):
        raise RuntimeError("executor lost")

    with monkeypatch.context() as patch:
        if broken == "index":
            patch.setattr(FactIndex, "append", crash)
        else:
            patch.setattr(identities, "by_date_key", crash)
        with pytest.raises(RuntimeError):
            load.load_batch(warehouse, cards(spark, "2024-05-03", [5, 6, 7]), AS_OF, run_tests=False)
    load.load_batch(warehouse, cards(spark, "2024-05-04", [7, 8]), AS_OF, run_tests=False)
    assert odometers(warehouse) == [1, 2, 3, 4, 5, 6, 7, 8]
    days = {r["odometer"]: str(r["date"]) for r in warehouse.table("listing_fact").join(warehouse.table("date_dim"), "date_key").collect()}
    assert (days[7], days[8]) == ("2024-05-03", "2024-05-04")
    assert FactIndex(warehouse).rows().distinct().count() == FactIndex(warehouse).rows().count() == 8


def test_a_grown_index_is_rewritten_into_more_buckets(spark, warehouse, monkeypatch):
    monkeypatch.setattr(identities, "BUCKET_BYTES", 500)
    load.load_batch(warehouse, cards(spark, "2024-05-03", range(10, 90)), AS_OF, run_tests=False)
    slot, buckets = warehouse.state(identities.INDEX).split("-")
    assert slot == "b" and int(buckets) > 1
    load.load_batch(warehouse, cards(spark, "2024-05-04", range(85, 95)), AS_OF, run_tests=False)
    assert odometers(warehouse) == [*range(1, 6), *range(10, 95)]


def test_a_large_load_is_never_written_into_few_buckets(spark, warehouse, monkeypatch):
    monkeypatch.setattr(identities, "BUCKET_BYTES", 500)
    written, insert = [], FactIndex._insert
    monkeypatch.setattr(FactIndex, "_insert", lambda self, rows, state, overwrite=False: (written.append(state), insert(self, rows, state, overwrite)))
    load.load_batch(warehouse, cards(spark, "2024-05-03", range(10, 90)), AS_OF, run_tests=False)
    assert written and all(int(state.split("-")[1]) > 1 for state in written)
    assert FactIndex(warehouse).rows().distinct().count() == len(odometers(warehouse)) == 85


def test_a_warehouse_without_an_index_gets_one(spark, warehouse):
    other = Warehouse(spark, scratch_path(spark, "copied"))
    other.replace(warehouse.table("listing_fact"), "listing_fact", partition_by=["date_key"])
    assert FactIndex(other).unseen(warehouse.table("work/fact_candidates"), True).isEmpty()


def test_a_place_on_a_card_without_a_readable_date_is_not_known(spark, warehouse):
    rows = [("soon", "$1", "1km", "2020", "Corolla SX", "SX", "Kent Town", "SA"), ("2024-05-05", "$1", "2km", "2020", "Corolla SX", "SX", "(Kent Town)", "SA")]
    load.load_batch(warehouse, spark.createDataFrame(rows, RAW_LISTING_SCHEMA), AS_OF, run_tests=False)
    assert warehouse.table("location_dim").filter(F.col("suburb") == "KENT TOWN").isEmpty()
    assert odometers(warehouse) == [1, 2, 3, 4, 5]
