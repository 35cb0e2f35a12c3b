"""Queries over the raw sources: stored pages, delivered files and published snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.functions import columns as C
from carlot.operators.activity import arrivals_per_period
from carlot.operators.reshape import blank_to_null, deduplicate, union_relations
from carlot.operators.sizing import spread_small_scan
from carlot.operators.staging import STAGED_COLUMNS, split_staged, stage_listings
from carlot.plans.context import REPORT_DATE, fresh_warehouse
from carlot.schemas import RAW_LISTING_COLUMNS
from carlot.sources import landing, pages, snapshots
from carlot.sources.tables import read_landing_lines, read_listing_cards, read_result_pages
from carlot.storage import Warehouse

LANDED_COLUMNS = ["file_name", "line_no", *RAW_LISTING_COLUMNS]
PAGE_CARD_COLUMNS = ["page_id", "card_no", *RAW_LISTING_COLUMNS]
RAW_SOURCES = ["listing_cards", "result_pages", "landing_lines"]


def extract_page_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listing rows parsed from stored result pages, one per well-formed card.

    The pages are parsed once; the malformed cards go to the quarantine table.
    """
    return extracted_pages(spark, data_dir).table("page_cards").select(*PAGE_CARD_COLUMNS)


def extracted_pages(spark: SparkSession, data_dir: str) -> Warehouse:
    """A warehouse with the ``page_cards`` and the ``quarantine/extract_page_cards`` of all stored pages."""
    wh = fresh_warehouse(spark, "pages")
    parsed = wh.replace(pages.page_cards(spread_small_scan(read_result_pages(spark, data_dir))), "work/page_cards")
    good, bad = pages.split_cards(parsed)
    wh.replace(good, "page_cards")
    wh.replace(bad, "quarantine/extract_page_cards")
    return wh


def publish_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every raw card as NDJSON, one folder per scrape date, and read the snapshots back."""
    folder = fresh_warehouse(spark, "snapshots").path("landing")
    snapshots.write_snapshots(read_listing_cards(spark, data_dir), folder)
    return snapshots.read_snapshots(spark, folder)


def load_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files loaded into the raw table (latest delivery per file), read back."""
    loaded = landing.load_landing_files(read_landing_lines(spark, data_dir))
    wh = fresh_warehouse(spark, "landing")
    rows, quarantine = landing.split_parsed(wh.replace(loaded.parsed, "work/landing_parsed"))
    wh.replace(quarantine, "quarantine/load_landing_files")
    return landing.land_raw_listings(wh, rows).select(*LANDED_COLUMNS)


def latest_file_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landing line as in its file's latest delivery."""
    lines = read_landing_lines(spark, data_dir)
    return deduplicate(lines, ["file_name", "line_no"], [F.col("received_ms").desc()])


def read_matching_files(spark: SparkSession, data_dir: str, pattern: str = "LISTINGS-2024-06-%") -> DataFrame:
    """Every landing row of the files whose name matches the pattern (case-insensitive)."""
    return landing.matching_files(read_landing_lines(spark, data_dir), pattern)


def union_raw_sources(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """Raw listing rows of cards, pages and delivered files, unioned by column name with their source."""
    cards = read_listing_cards(spark, data_dir)
    page_rows = extract_page_cards(spark, data_dir)
    file_rows = landing.load_landing_files(read_landing_lines(spark, data_dir)).rows.select(*LANDED_COLUMNS)
    return union_relations([cards, page_rows, file_rows], RAW_SOURCES, "_source", where=where)


def combine_listing_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned listings of the last three months, each with the sources that showed it.

    Cards that do not parse go to ``quarantine/combine_listing_sources`` with their source.
    """
    return combined_sources(spark, data_dir).table("combined_listings")


def combined_sources(spark: SparkSession, data_dir: str) -> Warehouse:
    """A warehouse with the ``combined_listings`` of all raw sources and their quarantine."""
    recent = F.try_to_date("date", "yyyy-MM-dd") >= F.add_months(F.lit(REPORT_DATE), -3)
    raw = union_raw_sources(spark, data_dir, recent)
    # Filtering on the source's name leaves only that source in each plan.
    staged = [stage_listings(raw.filter(F.col("_source") == name), on_error="quarantine").listings.withColumn("source", F.lit(name))
              for name in RAW_SOURCES]
    wh = fresh_warehouse(spark, "combined-sources")
    combined = wh.replace(reduce(DataFrame.unionByName, staged), "work/staged_all")
    rows, quarantine = split_staged(combined, ["source"])
    wh.replace(quarantine, "quarantine/combine_listing_sources")
    # A flag per source stays in a hash aggregate, where sets of names would have all rows sorted.
    names = sorted(RAW_SOURCES)
    shown = rows.groupBy(*STAGED_COLUMNS).agg(*[F.max(F.col("source") == name).alias(f"_{name}") for name in names])
    sources = F.array_compact(F.array(*[F.when(F.col(f"_{name}"), name) for name in names]))
    wh.replace(shown.select(*STAGED_COLUMNS, sources.alias("sources")), "combined_listings")
    return wh


def ingest_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """When data arrives and where the crawl stalls, per hour and per minute."""
    return arrivals_per_period(read_result_pages(spark, data_dir), read_landing_lines(spark, data_dir))


def blank_strings_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return blank_to_null(read_listing_cards(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per source and reason across staging, page extraction and file loading."""
    staged = stage_listings(read_listing_cards(spark, data_dir), on_error="quarantine").quarantine.select(
        F.lit("stage_listings").alias("source"), "reason", "n_rows")
    _, bad_cards = pages.extract_page_cards(spread_small_scan(read_result_pages(spark, data_dir)))
    cards = bad_cards.select(F.lit("extract_page_cards").alias("source"), "reason", F.lit(1).cast("bigint").alias("n_rows"))
    files = landing.load_landing_files(read_landing_lines(spark, data_dir)).quarantine.select(
        F.lit("load_landing_files").alias("source"), "reason", F.lit(1).cast("bigint").alias("n_rows"))
    return staged.unionByName(cards).unionByName(files).groupBy("source", "reason").agg(F.sum("n_rows").alias("n"))


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.delivery_report(read_landing_lines(spark, data_dir))


# Local time zone of the marketplace.
MARKET_TIME_ZONE = "Australia/Sydney"


def page_fetch_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch time as Sydney wall time, epoch seconds and nearest UTC midnight."""
    pages_df = read_result_pages(spark, data_dir)
    return pages_df.select(
        "page_id",
        C.local_wall_time("fetched_at", MARKET_TIME_ZONE).alias("fetched_local"),
        C.epoch_seconds("fetched_at").alias("fetched_epoch_s"),
        C.nearest_utc_midnight("fetched_at").alias("fetched_rounded"),
    )


def page_url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    pages_df = read_result_pages(spark, data_dir)
    return pages_df.select(
        "page_id",
        C.url_host("url").alias("url_host"),
        C.url_path("url").alias("url_path"),
        C.url_parameter("url", "page").alias("page_param"),
        C.url_parameter("url", "sort").alias("sort_param"),
        C.url_parameter("url", "uid").alias("uid_param"),
    )
