"""Withdrawing a scrape day and combining sources, against the long way round."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carlot.jobs.load import build_warehouse
from carlot.jobs.withdraw import VALUES, withdraw_day
from carlot.plans import pipeline, quality, sources
from carlot.plans.context import built_warehouse, fresh_warehouse
from carlot.sources.tables import read_gazetteer, read_listing_cards
from carlot.streaming.ingest import fact_with_values

DAY, AS_OF = dt.date(2024, 2, 10), dt.date(2024, 6, 30)


def facts(wh):
    return {tuple(r)[:-1]: r["date"] for r in fact_with_values(wh).select(*VALUES, "date").collect()}


# The first day opened most locations, so taking it back also moves facts of later days.
@pytest.mark.parametrize("folder, day", [("small_dir", DAY), ("odd_dir", None)])
def test_withdrawn_day_leaves_the_facts_of_a_build_without_it(spark, request, folder, day):
    data_dir = request.getfixturevalue(folder)
    cards, full = read_listing_cards(spark, data_dir), built_warehouse(spark, data_dir)
    day = day or full.table("date_dim").agg(F.min("date")).first()[0]
    corrected, clean = fresh_warehouse(spark, "corrected"), fresh_warehouse(spark, "clean")
    changed = {tuple(r)[:-2]: (r.old_date, r.new_date) for r in withdraw_day(full, corrected, cards, day, AS_OF).collect()}
    build_warehouse(clean, cards.filter(F.col("date") != F.lit(day.isoformat())), read_gazetteer(spark, data_dir), AS_OF, run_tests=False)
    before, after = facts(full), facts(clean)
    assert facts(corrected) == after
    assert changed == {k: (d, after.get(k)) for k, d in before.items() if after.get(k) != d}
    assert corrected.table("listings_obt").count() == clean.table("listings_obt").count()
    assert withdraw_day(corrected, fresh_warehouse(spark, "again"), cards, day, AS_OF).count() == 0


def test_combined_sources_hold_the_staged_cards(spark, small_dir):
    combined = sources.combine_listing_sources(spark, small_dir)
    staged = pipeline.staged_listings(spark, small_dir).filter("date >= '2024-03-30'")
    cards = combined.filter(F.array_contains("sources", "listing_cards")).drop("sources")
    assert cards.count() == staged.count() and not cards.exceptAll(staged.select(*cards.columns)).count()
    assert combined.count() == combined.drop("sources").distinct().count()
    assert {s for r in combined.select("sources").distinct().collect() for s in r.sources} == set(sources.RAW_SOURCES)


def test_gazetteer_rules(spark, tmp_path):
    rows = [(1, "OK", "NSW", -33.0, 151.0), (2, "Low", "NSW", None, None), (3, " (X)", "NSW", float("nan"), 151.0), (4, "FAR", "WA", -33.0, 113.14),
            (5, "HALF", "WA", None, 120.0)]
    spark.createDataFrame(rows, "id long, suburb string, state string, latitude double, longitude double").write.parquet(str(tmp_path / "suburb_gazetteer.parquet"))
    found = sorted((r.id, r.rule) for r in quality.check_gazetteer_entries(spark, str(tmp_path)).collect())
    assert found == [(2, "not_upper_case"), (3, "latitude_range"), (3, "unmatchable_text"), (4, "longitude_range"), (5, "lone_coordinate")]


def test_export_obstacles(spark, small_dir):
    found = sorted(tuple(r) for r in quality.check_export_schema(spark, small_dir).collect())
    point = "struct<longitude:double,latitude:double>"
    assert found == [("landing_lines", "forbidden", "LINE", "string"), ("listings_obt", "type", "GEOLOCATION", point),
                     ("location_dim", "type", "GEOLOCATION", point), ("result_pages", "forbidden", "HTML", "string")]
