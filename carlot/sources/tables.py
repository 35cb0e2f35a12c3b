"""Readers for the raw tables, always with their declared schemas.

Each raw table is a Parquet dataset named ``<name>.parquet`` inside a data
folder.  Column pruning and filters applied by callers reach the Parquet scan,
so a job that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carlot.schemas import (
    GAZETTEER_SCHEMA,
    LANDING_LINES_SCHEMA,
    RAW_LISTING_SCHEMA,
    RESULT_PAGES_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Scan one raw table; with ``schema`` the declared types are enforced."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily listing-card snapshots stacked together; every field is text."""
    return read_table(spark, data_dir, "listing_cards", RAW_LISTING_SCHEMA)


def read_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suburb reference list with coordinates."""
    return read_table(spark, data_dir, "suburb_gazetteer", GAZETTEER_SCHEMA)


def read_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored search-result pages (raw HTML)."""
    return read_table(spark, data_dir, "result_pages", RESULT_PAGES_SCHEMA)


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered snapshot files, one row per text line."""
    return read_table(spark, data_dir, "landing_lines", LANDING_LINES_SCHEMA)


def load_gazetteer_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Load a gazetteer delivered as CSV with the fixed schema (never inferred)."""
    return spark.read.schema(GAZETTEER_SCHEMA).option("header", str(header).lower()).option("mode", "FAILFAST").csv(path)
