"""Daily newline-delimited JSON snapshots of raw listing rows.

One folder per scrape date (``date=yyyy-MM-dd``).  Writes use dynamic
partition overwrite, so rewriting a date replaces exactly that date's
snapshot and leaves the others untouched; NULL fields are written as explicit
``null`` values.  The files are gzipped, as field names and repeated values make up
most of their text.  Reads always use the fixed eight-string schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlot.schemas import RAW_LISTING_COLUMNS, RAW_LISTING_SCHEMA


# Folder column: the scrape date, which each record holds as well, so that an empty text stays one.
DAY_FOLDER = "scrape_date"
_SNAPSHOT_SCHEMA = T.StructType([*RAW_LISTING_SCHEMA.fields, T.StructField(DAY_FOLDER, T.StringType())])


def write_snapshots(raw: DataFrame, path: str) -> None:
    """Write raw rows as one NDJSON snapshot folder per date."""
    (
        raw.select(*RAW_LISTING_COLUMNS, F.col("date").alias(DAY_FOLDER))
        .hint("rebalance", DAY_FOLDER)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .option("compression", "gzip")
        .partitionBy(DAY_FOLDER)
        .json(path)
    )


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read every snapshot with the fixed schema."""
    return _snapshots(spark, path).select(*RAW_LISTING_COLUMNS)


def _snapshots(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SNAPSHOT_SCHEMA).option("mode", "FAILFAST").json(path)


def read_snapshot_day(spark: SparkSession, path: str, day: str) -> DataFrame:
    """One scrape date's snapshot; the filter on the folder's date prunes every other day."""
    return _snapshots(spark, path).filter(F.col(DAY_FOLDER) == F.lit(day)).select(*RAW_LISTING_COLUMNS)


def read_files_like(
    spark: SparkSession, folder: str, pattern: str, schema, fmt: str = "json", exclude: str | None = None
) -> DataFrame:
    """All files under ``folder`` whose name matches a case-insensitive LIKE pattern, as one table.

    Each row carries its ``source_file``.  The filter is on the file-name
    metadata column, which Spark evaluates per file, so files that do not
    match are skipped rather than read and filtered row by row.
    """
    df = spark.read.schema(schema).format(fmt).option("recursiveFileLookup", "true").load(folder)
    name = F.col("_metadata.file_name")
    keep = name.ilike(pattern)
    if exclude:
        keep = keep & ~name.ilike(exclude)
    return df.select("*", name.alias("source_file")).filter(keep)
