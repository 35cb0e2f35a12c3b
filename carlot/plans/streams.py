"""Streaming queries: each drains its stream into a fresh warehouse and returns the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carlot.jobs.load import load_gazetteer
from carlot.plans.context import REPORT_DATE, fresh_warehouse
from carlot.schemas import LANDING_LINES_SCHEMA, RAW_LISTING_SCHEMA
from carlot.sources.tables import read_gazetteer, table_path
from carlot.streaming import ingest


def ingest_snapshots_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listing cards into the warehouse and return the fact with its natural values."""
    wh = fresh_warehouse(spark, "stream-ingest")
    load_gazetteer(wh, read_gazetteer(spark, data_dir))
    cards = ingest.table_file_stream(spark, table_path(data_dir, "listing_cards"), RAW_LISTING_SCHEMA)
    ingest.ingest_snapshots(cards, wh, wh.path("_checkpoint"), REPORT_DATE).awaitTermination()
    return ingest.fact_with_values(wh)


def stream_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered lines and return the parsed rows of every file's latest delivery."""
    wh = fresh_warehouse(spark, "stream-landing")
    lines = ingest.table_file_stream(spark, table_path(data_dir, "landing_lines"), LANDING_LINES_SCHEMA)
    ingest.stream_landing_files(lines, wh, wh.path("_checkpoint")).awaitTermination()
    return ingest.current_landing_lines(wh).rows


def stream_daily_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listing cards and return the running card count per (date, state)."""
    wh = fresh_warehouse(spark, "stream-counts")
    cards = ingest.table_file_stream(spark, table_path(data_dir, "listing_cards"), RAW_LISTING_SCHEMA)
    ingest.stream_daily_state_counts(cards, wh, wh.path("_checkpoint")).awaitTermination()
    return wh.table("daily_state_counts").select("date", "state", "cards")
