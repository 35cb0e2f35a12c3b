"""Page extraction, landing-line parsing, snapshot publishing and URL parts.

The HTML pages and JSON lines here are made up for the test.
"""

from __future__ import annotations

import json
import re
import tempfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carlot.functions import columns as C
from carlot.plans import sources as plans
from carlot.schemas import LANDING_LINES_SCHEMA, RAW_LISTING_COLUMNS, RAW_LISTING_SCHEMA
from carlot.session import scratch_path
from carlot.sources import landing, pages, snapshots
from carlot.sources.tables import read_listing_cards, read_result_pages

CARD = """<a class="carListing" href="/car/1">
  <h3 class="carListing--title">2019 <strong class="mmv">Make Corolla <span class="variant">Ascent</span></strong></h3>
  <span class="carListingPrice--advertisedPrice">$20,000</span>
  <span class="carListing--mileage">50,000km</span>
  <div class="carListing--location">Sydney, NSW 2000</div>
</a>"""

ODD_PAGE = """<html><body>
<a class="carListingBanner" href="/finance">Finance</a>
<a class="carListing carListing--featured" href="/car/2">
  <h3 class="carListing--title">
     2020 <strong class="mmv">Make Land Cruiser <span class="variant">GX &amp; Co (4x4)</span></strong></h3>
  <span class="carListing--mileage">1,000km</span>
  <div class="carListing--location">O&#39;Connor, ACT 2602</div>
</a>
<a class="carListing" href="/car/3">
  <h3 class="carListing--title">2018 <strong class="mmv">Make Yaris <span class="variant"></span></strong></h3>
  <span class="carListingPrice--advertisedPrice">$9,990</span>
  <div class="carListing--location">Perth, WA 6000</div>
</a>
</body></html>"""


def test_golden_card_round_trip():
    [(fields, missing)] = pages.extract_cards(CARD)
    assert missing is None
    assert fields == {
        "price": "$20,000", "odometer": "50,000km", "year": "2019", "car_model": "Corolla Ascent",
        "type": "Ascent", "suburb": "Sydney", "state": "NSW",
    }


def test_odd_cards():
    cards = pages.extract_cards(ODD_PAGE)
    assert len(cards) == 2
    first, missing = cards[0]
    assert missing is None
    assert first["price"] is None
    assert first["car_model"] == "Land Cruiser GX & Co (4x4)"
    assert first["suburb"] == "O'Connor"
    assert first["year"] == "2020"
    assert cards[1] == ({}, "mileage")
    assert pages.extract_cards("<html><body>no cards</body></html>") == []


def test_a_card_that_is_never_closed_ends_at_the_next():
    def card(year: int, variant: str) -> str:
        return (f'<div><a class="carListing x"><h3 class="carListing--title">{year} <strong class="mmv">Make Model {variant}</strong></h3>'
                '<span class="carListing--mileage">5km</span><div class="carListing--location">Perth, WA 6000</div>')

    variant = '<span class="variant">SX</span>'
    page = f"{card(2001, variant)}</div>{card(2002, '')}{card(2003, variant)}</a></div></div>{card(2004, variant)}</a>"
    assert [(fields.get("year"), missing) for fields, missing in pages.extract_cards(page)] == [
        ("2001", None), (None, "variant"), ("2003", None), ("2004", None)]


def test_page_cards_job(spark):
    frame = spark.createDataFrame(
        [(1, "https://x/p?page=1", "2024-06-30 23:30:00", CARD), (2, "x/p?page=2", "2024-06-30 01:00:00", ODD_PAGE)],
        "page_id bigint, url string, fetched_at string, html string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    good, bad = pages.extract_page_cards(frame)
    assert sorted((r.page_id, r.card_no) for r in good.collect()) == [(1, 1), (2, 1)]
    assert [(r.page_id, r.card_no, r.reason) for r in bad.collect()] == [(2, 2, "mileage")]


LINES = [
    ("listings-2024-06-01-s000.json", 1, 100, '{"date": "2024-06-01", "price": "$1,000", "year": 2019, "badge": "x", "suburb": "Caf\\u00e9"}'),
    ("listings-2024-06-01-s000.json", 2, 100, '{"date": "2024-06-01", "price": null'),
    ("listings-2024-06-01-s000.json", 3, 100, "   "),
    ("listings-2024-06-01-s000.json", 4, 100, "[1, 2]"),
    ("listings-2024-06-02-s000.json", 1, 100, '{"date": "2024-06-02", "price": "old"}'),
    ("listings-2024-06-02-s000.json", 1, 200, '{"date": "2024-06-02", "price": "new"}'),
    ("listings-2024-06-02-s000.json", 1, 200, '{"date": "2024-06-02", "price": "new"}'),
]


def test_landing_lines(spark):
    loaded = landing.load_landing_files(spark.createDataFrame(LINES, LANDING_LINES_SCHEMA))
    rows = {(r.file_name[9:19], r.line_no): r for r in loaded.rows.collect()}
    assert set(rows) == {("2024-06-01", 1), ("2024-06-02", 1)}
    first = rows[("2024-06-01", 1)]
    assert (first.year, first.suburb, first.type, first.price) == ("2019", "Café", None, "$1,000")
    assert rows[("2024-06-02", 1)].price == "new"
    assert sorted(r.line_no for r in loaded.quarantine.collect()) == [2, 4]
    with pytest.raises(Exception, match="malformed line"):
        landing.load_landing_files(spark.createDataFrame(LINES, LANDING_LINES_SCHEMA), on_error="fail").rows.collect()


def test_publish_snapshots_round_trip_and_rewrite(spark, small_dir):
    cards = read_listing_cards(spark, small_dir)
    folder = scratch_path(spark, "snapshots-test")
    snapshots.write_snapshots(cards, folder)
    snapshots.write_snapshots(cards.filter(F.col("date") == "2024-06-30"), folder)
    back = snapshots.read_snapshots(spark, folder)
    assert back.exceptAll(cards).count() == 0 and cards.exceptAll(back).count() == 0
    assert back.filter(F.col("price").isNull()).count() == cards.filter(F.col("price").isNull()).count()


def test_snapshots_take_less_room_than_their_text(spark, small_dir, tmp_path):
    cards = read_listing_cards(spark, small_dir).filter("date < '2024-01-08'")
    snapshots.write_snapshots(cards, str(tmp_path / "landing"))
    stored = sum(f.stat().st_size for f in (tmp_path / "landing").rglob("part-*"))
    assert 0 < stored < cards.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] / 2


def test_many_pages_of_one_batch_are_parsed_some_at_a_time():
    pages_held = 3 * pages.PAGES_AT_ONCE + 1
    html = '<a class="carListing"></a>' * 2
    batch = pa.RecordBatch.from_pylist([{"page_id": i, "date": "2024-01-01", "html": html} for i in range(pages_held)])
    found = list(pages._extract_batches(iter([batch])))
    assert len(found) == 4 and sum(b.num_rows for b in found) == 2 * pages_held


def test_url_parts(spark):
    urls = spark.createDataFrame(
        [("https://www.x.com/for-sale/used?page=3&uid=9",), ("m.x.com/a/b?sort=new&page=",), ("android-app://x.y/path",), ("x.com?next=/a/b?c",)],
        "url string",
    )
    got = urls.select(
        C.url_host("url"), C.url_path("url"), C.url_parameter("url", "page"), C.url_parameter("url", "id"),
        C.url_parameter("url", "uid"), C.url_parameter("url", "sort"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("www.x.com", "for-sale/used", "3", None, "9", None),
        ("m.x.com", "a/b", None, None, None, "new"),
        ("x.y", "path", None, None, None, None),
        ("x.com", "a/b", None, None, None, None),
    ]


def test_union_of_sources_counts_every_row(spark, small_dir):
    union = plans.union_raw_sources(spark, small_dir)
    per_source = {r["_source"]: r["count"] for r in union.groupBy("_source").count().collect()}
    assert per_source["listing_cards"] == read_listing_cards(spark, small_dir).count()
    assert per_source["result_pages"] == plans.extract_page_cards(spark, small_dir).count()
    assert per_source["landing_lines"] == plans.load_landing_files(spark, small_dir).count()
    assert union.columns[:8] == RAW_LISTING_COLUMNS


def test_every_card_anchor_is_either_extracted_or_quarantined(spark, small_dir):
    """Brute force over the stored pages: anchors whose class list holds the card token."""
    pages_df = read_result_pages(spark, small_dir)
    anchors = 0
    for row in pages_df.select("html").collect():
        for classes in re.findall(r'<a class="([^"]*)"', row.html):
            anchors += "carListing" in classes.split()
    good, bad = pages.extract_page_cards(pages_df)
    assert good.count() + bad.count() == anchors


def test_files_matching_a_name_pattern(spark):
    # Delivered file names and rows are made up for the test.
    folder = Path(tempfile.mkdtemp(prefix="carlot-pattern-"))
    names = ["listings-2024-06-01-s000.json", "LISTINGS-2024-06-02-s001.json", "listings-2024-05-31-s000.json",
             "notes-2024-06-01.json"]
    for name in names:
        day = name.split("-", 1)[1][:10]
        (folder / name).write_text(json.dumps({"date": day, "price": "$1,000", "state": "NSW"}) + "\n")
    got = snapshots.read_files_like(spark, str(folder), "LISTINGS-2024-06-%", RAW_LISTING_SCHEMA)
    assert sorted((r.source_file, r.date) for r in got.collect()) == [
        ("LISTINGS-2024-06-02-s001.json", "2024-06-02"),
        ("listings-2024-06-01-s000.json", "2024-06-01"),
    ]
    minus = snapshots.read_files_like(spark, str(folder), "listings-%", RAW_LISTING_SCHEMA, exclude="%-s001.json")
    assert sorted(r.source_file for r in minus.collect()) == [
        "listings-2024-05-31-s000.json", "listings-2024-06-01-s000.json"]


def test_filters_on_landing_fields_do_not_parse_lines_again(spark):
    lines = spark.createDataFrame([("listings-2024-01-01-s001.json", 1, 5, '{"date": "2024-01-01", "price": 7}')],
                                  "file_name string, line_no long, received_ms long, line string")
    rows = landing.load_landing_files(lines).rows.filter("date >= '2024-01-01'")
    assert [r["price"] for r in rows.collect()] == ["7"]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") <= 3
