"""Large loads keep what one task holds bounded, whatever the number of cores."""

import datetime as dt

from pyspark.sql import functions as F

from carlot.jobs.load import load_batch, load_gazetteer
from carlot.operators import sizing
from carlot.operators.staging import stage_listings
from carlot.operators.warehouse import fact_candidates, unresolvable_listings
from carlot.schemas import GAZETTEER_SCHEMA, RAW_LISTING_SCHEMA
from carlot.session import scratch_path
from carlot.storage import Warehouse

DAY = dt.date(2024, 1, 1)
# Made up for the test.
CARDS = [("2024-01-01", "$20,000", f"{i}km", "2020", "Corolla Ascent", "Ascent", "Perth", "WA") for i in range(20)]
CARDS += [("2024-01-01", "POA", "5km", "2020", "Corolla Ascent", "Ascent", "Perth", "WA")] * 2


def test_staging_a_large_load_keeps_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(sizing, "GROUPED_ROWS", 10)
    staged = stage_listings(spark.createDataFrame(CARDS, RAW_LISTING_SCHEMA), on_error="quarantine", n_cards=1000)
    assert staged.listings.rdd.getNumPartitions() == 100
    assert staged.rows.count() == 20
    assert [(r["price"], r["reason"], r["n_rows"]) for r in staged.quarantine.collect()] == [("POA", "price", 2)]


def test_first_sightings_of_a_large_load_keep_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(sizing, "GROUPED_ROWS", 10)
    resolved = spark.createDataFrame(
        [(2020, "COROLLA", "ASCENT", 1, i % 20, 5, DAY) for i in range(40)],
        "year long, car_model string, type string, location_key long, price long, odometer long, date date")
    dates = spark.createDataFrame([(1, DAY)], "date_key long, date date")
    cars = spark.createDataFrame([(1, 2020, "COROLLA", "ASCENT")], "car_key long, year long, car_model string, type string")
    found = fact_candidates(resolved, F.broadcast(dates), F.broadcast(cars), 1000)
    assert found.rdd.getNumPartitions() == 100 and found.count() == 20


def test_lost_listings_are_found_without_moving_the_listings(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        staged = spark.createDataFrame([(DAY, "PERTH", "WA"), (DAY, "NOWHERE", "WA")], "date date, suburb string, state string")
        known = spark.createDataFrame([("PERTH", "WA", DAY)], "suburb string, state string, known_from date")
        lost = unresolvable_listings(staged, known.drop("known_from"), known)
        assert [r["suburb"] for r in lost.collect()] == ["NOWHERE"]
        assert "BroadcastHashJoin" in lost._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_first_micro_batch_does_not_store_its_listings_twice(spark):
    wh = Warehouse(spark, scratch_path(spark, "first-batch"))
    load_gazetteer(wh, spark.createDataFrame([(1, "PERTH", "WA", -31.9, 115.8)], GAZETTEER_SCHEMA))
    cards = spark.createDataFrame(CARDS, RAW_LISTING_SCHEMA)
    added = load_batch(wh, cards, DAY, run_tests=False, rebuild_obt=False, dates_continue=True)
    assert added.new_facts.count() == 20
    assert not wh.exists("work/listings_to_resolve")
