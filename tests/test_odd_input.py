"""Loads and readers on awkward input: crashes, split dates, folder tables and odd lines.  All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carlot.checks.core import quality_report
from carlot.checks.warehouse import staging_tests
from carlot.jobs import load
from carlot.operators.warehouse import wide_table
from carlot.plans import context, sources, streams
from carlot.schemas import LANDING_LINES_SCHEMA, RAW_LISTING_SCHEMA
from carlot.session import scratch_path
from carlot.sources import landing, snapshots
from carlot.sources.tables import read_gazetteer, read_listing_cards
from carlot.storage import Warehouse
from carlot.streaming import ingest

AS_OF = dt.date(2024, 6, 30)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _card(date, suburb, km="10,000km", price="$20,000"):
    return (date, price, km, "2020", "Corolla SX", "SX", suburb, "SA")


@pytest.fixture
def warehouse(spark):
    wh = Warehouse(spark, scratch_path(spark, "odd-load"))
    gazetteer = [(1, "KENT TOWN", "SA", -34.9, 138.6), (2, "ADELAIDE", "SA", -34.9, 138.6)]
    load.load_gazetteer(wh, spark.createDataFrame(gazetteer, "id long, suburb string, state string, latitude double, longitude double"))
    return wh


# "(Kent Town)" is cleaned for the listing but does not match the gazetteer itself, so its location
# becomes known only through another card.
EARLY = [_card("2024-05-01", "(Kent Town)"), _card("2024-05-01", "Adelaide", "5km")]
LATE = [_card("2024-05-02", "Kent Town", "7km"), _card("2024-05-02", "(Kent Town)", "9km")]


def test_a_retried_load_ends_like_a_clean_one(spark, warehouse, monkeypatch):
    cards = spark.createDataFrame(EARLY + LATE, RAW_LISTING_SCHEMA)
    clean = Warehouse(spark, scratch_path(spark, "clean-load"))
    load.load_gazetteer(clean, warehouse.table("australian_suburbs"))
    load.load_batch(clean, cards, AS_OF, run_tests=False)

    def crash(*_):
        raise RuntimeError("executor lost")

    with monkeypatch.context() as broken:
        broken.setattr(load, "fact_candidates", crash)
        with pytest.raises(RuntimeError):
            load.load_batch(warehouse, cards, AS_OF, run_tests=False)
    load.load_batch(warehouse, cards, AS_OF, run_tests=False)
    assert _sorted(ingest.fact_with_values(warehouse)) == _sorted(ingest.fact_with_values(clean))
    assert _sorted(warehouse.table("location_dim")) == _sorted(clean.table("location_dim"))


def test_a_date_split_over_batches_loses_nothing(spark, warehouse):
    day = [_card("2024-05-01", "(Kent Town)"), _card("2024-05-01", "Kent Town", "7km")]
    for part in ([day[0]], [day[1]]):
        load.load_batch(warehouse, spark.createDataFrame(part, RAW_LISTING_SCHEMA), AS_OF, run_tests=False, dates_continue=True)
    assert [r["odometer"] for r in ingest.fact_with_values(warehouse).orderBy("odometer").collect()] == [7, 10_000]


def test_streams_read_folder_tables_and_the_warehouse_follows_its_input(spark, small_dir):
    folder = scratch_path(spark, "folder-tables")
    cards = read_listing_cards(spark, small_dir).filter("date >= '2024-06-25'")
    cards.repartition(3).write.parquet(f"{folder}/listing_cards.parquet")
    read_gazetteer(spark, small_dir).write.parquet(f"{folder}/suburb_gazetteer.parquet")
    counts = streams.stream_daily_state_counts(spark, folder)
    assert _sorted(counts) == _sorted(cards.groupBy("date", "state").count())
    before = context.built_warehouse(spark, folder)
    assert context.built_warehouse(spark, folder) is before
    read_listing_cards(spark, small_dir).filter("date = '2024-06-24'").write.mode("append").parquet(f"{folder}/listing_cards.parquet")
    after = context.built_warehouse(spark, folder)
    assert after.table("date_dim").count() == before.table("date_dim").count() + 1


@pytest.mark.parametrize("line, year", [
    ('{"year": 1.50}', "1.50"), ('{"year":1e5, "x": {"year": 7}}', "1e5"), ('{"year": "1.50"}', "1.50"), ('{"year": 2019}', "2019"),
    ('{"x":{"year":1.50},"year":1.5}', "1.5"), ('{"x": "\\"year\\": 7", "year": -0.70}', "-0.70"), ('{"year": 1, "year": 2}', "2"),
    ('{"year": {"a": 1.0}}', '{"a":1.0}'), ('{"year": null}', None), ('{"year": "caf\\u00e9"}', "café"),
])
def test_fields_keep_their_text(spark, line, year):
    lines = spark.createDataFrame([("f", 1, 1, line)], LANDING_LINES_SCHEMA)
    assert [r["year"] for r in landing.parse_lines(lines).rows.collect()] == [year]


def test_lines_that_are_no_object_are_quarantined(spark):
    bad = ['{"price":"a"} trailing', '{"price":"a"}] x', '{"price":"a"}} x', '{"price":"a"},{"b":1}', '{"price":"a"}, "b": 1', "[1]", "5", "null", "{'a':1}", '{"a":01}', '{"a']
    blank = ["", "  ", "\u00a0", "\x0c"]
    lines = spark.createDataFrame([("f", i, 1, text) for i, text in enumerate(bad + blank)], LANDING_LINES_SCHEMA)
    loaded = landing.parse_lines(lines)
    assert loaded.rows.collect() == []
    assert sorted(r["line_no"] for r in loaded.quarantine.collect()) == list(range(len(bad)))


def test_a_redelivered_file_with_a_numeric_name_is_replaced(spark):
    wh = Warehouse(spark, scratch_path(spark, "numeric-name"))
    for at, text in [(1, '{"price":"old"}'), (2, '{"price":"new"}')]:
        ingest.store_deliveries(wh, spark.createDataFrame([("007", 1, at, text)], LANDING_LINES_SCHEMA))
    assert [(r["file_name"], r["price"]) for r in ingest.current_landing_lines(wh).rows.collect()] == [("007", "new")]


def test_snapshots_keep_an_empty_date(spark):
    cards = spark.createDataFrame([_card("", "X"), _card(None, "X"), _card("2024-01-01", "X")], RAW_LISTING_SCHEMA)
    folder = scratch_path(spark, "odd-dates")
    snapshots.write_snapshots(cards, folder)
    assert _sorted(snapshots.read_snapshots(spark, folder)) == _sorted(cards)


def test_a_wrong_stored_type_is_reported(spark, warehouse):
    load.load_batch(warehouse, spark.createDataFrame(EARLY, RAW_LISTING_SCHEMA), AS_OF, run_tests=False)
    staged = warehouse.table("listings_staging")
    warehouse.replace(warehouse.replace(staged, "work/copy").withColumn("price", F.col("price").cast("int")), "listings_staging")
    tests = staging_tests(warehouse.table("listings_staging"), warehouse.table("locations_staging"), warehouse.stored_types("listings_staging"))
    failures = {r["test"]: r["failures"] for r in quality_report(tests).collect() if r["test"].startswith("type:")}
    assert failures == {"type:date": 0, "type:price": 1, "type:odometer": 0, "type:year": 0}


def test_malformed_page_cards_can_be_read_back(spark, small_dir):
    wh = sources.extracted_pages(spark, small_dir)
    parsed = wh.table("work/page_cards")
    assert wh.table("quarantine/extract_page_cards").count() == parsed.filter("missing is not null").count()
    assert wh.table("page_cards").count() == parsed.filter("missing is null").count()


def test_very_large_prices_do_not_overflow_the_means(spark):
    huge = 9_000_000_000_000_000_000
    fact = spark.createDataFrame([(1, 1, 1, huge, 1), (1, 1, 1, huge, 2)], "date_key long, car_key long, location_key long, price long, odometer long")
    dates = spark.createDataFrame([(1, AS_OF)], "date_key long, date date")
    cars = spark.createDataFrame([(1, 2020, "A", "B")], "car_key long, year long, car_model string, type string")
    places = spark.createDataFrame([(1, "S", "SA", None)], "location_key long, suburb string, state string, geolocation string")
    assert [r["avg_price_state"] for r in wide_table(fact, dates, cars, places, AS_OF).collect()] == [pytest.approx(huge)] * 2
