"""Structured Streaming jobs: continuous snapshot ingest, landing-file loading and running counts.

Every job reads files with a declared schema, keeps its progress in a
checkpoint folder and writes through ``foreachBatch`` so that repeated
writes do no harm: a micro-batch replayed after a failure, or a job stopped and
restarted from its checkpoint, gives the same tables.

* :func:`ingest_snapshots` applies each micro-batch of raw cards with the
  warehouse load (:func:`carlot.jobs.load.load_batch`): the batch's dates are
  applied oldest first, a late date only adds adverts not yet in the fact,
  and replays add nothing.
* :func:`stream_landing_files` stores every delivery; readers see the lines of
  each file's latest one, whatever the order of arrival.
* :func:`stream_daily_state_counts` maintains card counts per (date, state)
  with a stateful aggregation and no watermark, so late dates still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carlot.jobs.load import DIMENSION_BROADCAST_BYTES, load_batch, rebuild_wide_table
from carlot.schemas import RAW_LISTING_COLUMNS, RAW_LISTING_SCHEMA
from carlot.session import file_system
from carlot.sources.landing import LoadedLines, load_landing_files, snapshot_date
from carlot.storage import Warehouse


def snapshot_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily NDJSON snapshots landing in ``folder`` (``date=...`` subfolders), fixed schema."""
    reader = spark.readStream.schema(RAW_LISTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(folder).select(*RAW_LISTING_COLUMNS)


def table_file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream of its files, whether it is a folder of part files or one file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, table = file_system(spark, path)
    if fs.getFileStatus(table).isDirectory():
        return reader.parquet(path)
    # The file source takes folders only, so a single file is picked out of its parent by name.
    return reader.option("pathGlobFilter", table.getName()).parquet(table.getParent().toString())


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_snapshots(
    cards: DataFrame,
    wh: Warehouse,
    checkpoint: str,
    as_of,
    available_now: bool = True,
    rebuild_obt_each_batch: bool = False,
) -> StreamingQuery:
    """Apply every new micro-batch of raw cards to the warehouse.

    The gazetteer must already be loaded.  The wide table is rebuilt after
    each batch only when asked (it is a full rebuild); otherwise call
    :func:`carlot.jobs.load.rebuild_wide_table` when the stream is drained.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        load_batch(wh, batch, as_of, run_tests=False, rebuild_obt=rebuild_obt_each_batch, dates_continue=True)

    writer = cards.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _run(writer, available_now)


def finish_ingest(wh: Warehouse, as_of) -> DataFrame:
    """Rebuild the wide table once a stream has been drained."""
    return rebuild_wide_table(wh, as_of)


def fact_with_values(wh: Warehouse) -> DataFrame:
    """Fact rows with their first-seen date and natural values."""
    return (
        wh.table("listing_fact")
        .join(wh.broadcastable("date_dim", DIMENSION_BROADCAST_BYTES), "date_key")
        .join(wh.table("car_dim"), "car_key")
        .join(wh.broadcastable("location_dim", DIMENSION_BROADCAST_BYTES), "location_key")
        .select("date", "year", "car_model", "type", "suburb", "state", "price", "odometer")
    )


# Landing files ------------------------------------------------------------------

DELIVERED_LINES = "delivered_lines"


def store_deliveries(wh: Warehouse, batch: DataFrame) -> None:
    """Append a batch of delivered lines, in one folder per snapshot date.

    Nothing stored is read or rewritten, so a crash loses no line.  Lines that a replay
    stores again, and earlier deliveries, are told apart when the table is read.
    """
    dated = batch.select("line_no", "received_ms", "line", "file_name", snapshot_date("file_name").alias("snapshot_date"))
    wh.append(dated.hint("rebalance", "snapshot_date"), DELIVERED_LINES, partition_by=["snapshot_date"])


def stream_landing_files(lines: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store the lines of landing files as they stream in; :func:`current_landing_lines` reads them."""
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: None if batch.isEmpty() else store_deliveries(wh, batch)
    )
    return _run(writer, available_now)


def current_landing_lines(wh: Warehouse) -> LoadedLines:
    """Parsed rows and quarantined lines of every file's latest delivery so far."""
    return load_landing_files(wh.table(DELIVERED_LINES).drop("snapshot_date"))


# Running counts -----------------------------------------------------------------

def stream_daily_state_counts(cards: DataFrame, wh: Warehouse, checkpoint: str, table: str = "daily_state_counts",
                              available_now: bool = True) -> StreamingQuery:
    """Card counts per (date, state) kept up to date as cards stream in.

    A stateful aggregation without a watermark: its state holds one row per
    (date, state), which grows with the number of days, not with cards.  Each
    batch rewrites the whole (small) result table.
    """
    counts = cards.groupBy("date", "state").agg(F.count(F.lit(1)).alias("cards"))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: wh.replace(batch, table))
    )
    return _run(writer, available_now)
