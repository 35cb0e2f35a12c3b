"""Streaming jobs resume from their checkpoints and end where the batch jobs end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carlot.jobs.load import build_warehouse, load_gazetteer
from carlot.schemas import LANDING_LINES_SCHEMA
from carlot.session import scratch_path
from carlot.sources import landing, snapshots
from carlot.sources.tables import read_gazetteer, read_landing_lines, read_listing_cards
from carlot.storage import Warehouse
from carlot.streaming import ingest

AS_OF = dt.date(2024, 6, 30)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_snapshot_ingest_resumes_and_accepts_late_dates(spark, small_dir):
    cards = read_listing_cards(spark, small_dir)
    landing_dir = scratch_path(spark, "landing")
    wh = Warehouse(spark, scratch_path(spark, "stream-wh"))
    load_gazetteer(wh, read_gazetteer(spark, small_dir))
    checkpoint = wh.path("_checkpoint")
    # First delivery: every date except a few early ones, which arrive late.
    late = ["2024-06-20", "2024-06-21"]
    snapshots.write_snapshots(cards.filter(~F.col("date").isin(late) & (F.col("date") < "2024-06-28")), landing_dir)
    ingest.ingest_snapshots(ingest.snapshot_stream(spark, landing_dir, 40), wh, checkpoint, AS_OF).awaitTermination()
    snapshots.write_snapshots(cards.filter(F.col("date") >= "2024-06-28"), landing_dir)
    ingest.ingest_snapshots(ingest.snapshot_stream(spark, landing_dir, 40), wh, checkpoint, AS_OF).awaitTermination()
    snapshots.write_snapshots(cards.filter(F.col("date").isin(late)), landing_dir)
    ingest.ingest_snapshots(ingest.snapshot_stream(spark, landing_dir, 40), wh, checkpoint, AS_OF).awaitTermination()
    streamed = ingest.fact_with_values(wh)
    assert streamed.count() == streamed.select("year", "car_model", "type", "suburb", "state", "price", "odometer").distinct().count()

    # Replaying the stream from scratch over the same files changes nothing.
    again = ingest.ingest_snapshots(ingest.snapshot_stream(spark, landing_dir), wh, wh.path("_checkpoint2"), AS_OF)
    again.awaitTermination()
    assert _sorted(ingest.fact_with_values(wh)) == _sorted(streamed)

    # Every listing value of the late dates that was not seen earlier is present.
    batch = Warehouse(spark, scratch_path(spark, "batch-wh"))
    build_warehouse(batch, cards, read_gazetteer(spark, small_dir), AS_OF, run_tests=False)
    keys = ["year", "car_model", "type", "suburb", "state", "price", "odometer"]
    assert _sorted(streamed.select(*keys)) == _sorted(ingest.fact_with_values(batch).select(*keys))


def test_in_order_stream_equals_batch_build(spark, small_dir):
    cards = read_listing_cards(spark, small_dir)
    landing_dir = scratch_path(spark, "landing-ordered")
    wh = Warehouse(spark, scratch_path(spark, "stream-ordered"))
    load_gazetteer(wh, read_gazetteer(spark, small_dir))
    for bound in ("2024-03-01", "2024-05-01", "2024-07-01"):
        snapshots.write_snapshots(cards.filter((F.col("date") < bound)), landing_dir)
        ingest.ingest_snapshots(ingest.snapshot_stream(spark, landing_dir), wh, wh.path("_checkpoint"), AS_OF).awaitTermination()
    batch = Warehouse(spark, scratch_path(spark, "batch-ordered"))
    build_warehouse(batch, cards, read_gazetteer(spark, small_dir), AS_OF, run_tests=False)
    assert _sorted(ingest.fact_with_values(wh)) == _sorted(ingest.fact_with_values(batch))


def test_landing_stream_keeps_latest_delivery_whatever_the_order(spark, small_dir):
    lines = read_landing_lines(spark, small_dir)
    source = scratch_path(spark, "landing-lines")
    wh = Warehouse(spark, scratch_path(spark, "landing-wh"))
    checkpoint = wh.path("_checkpoint")
    latest_first = lines.groupBy("file_name").agg(F.max("received_ms").alias("received_ms"))
    newest = lines.join(latest_first, ["file_name", "received_ms"], "left_semi")
    older = lines.join(latest_first, ["file_name", "received_ms"], "left_anti")
    for part, name in ((newest, "a"), (older, "b"), (newest, "c")):
        part.write.mode("overwrite").parquet(f"{source}/{name}")
        stream = spark.readStream.schema(LANDING_LINES_SCHEMA).parquet(f"{source}/*")
        ingest.stream_landing_files(stream, wh, checkpoint).awaitTermination()
    # A batch replayed after a crash is stored twice and read once.
    ingest.store_deliveries(wh, newest)
    current, expected = ingest.current_landing_lines(wh), landing.load_landing_files(lines)
    assert _sorted(current.rows) == _sorted(expected.rows)
    assert _sorted(current.quarantine) == _sorted(expected.quarantine)


def test_running_state_counts(spark, small_dir):
    cards = read_listing_cards(spark, small_dir)
    landing_dir = scratch_path(spark, "count-landing")
    wh = Warehouse(spark, scratch_path(spark, "count-wh"))
    snapshots.write_snapshots(cards.filter(F.col("date") >= "2024-06-15"), landing_dir)
    ingest.stream_daily_state_counts(ingest.snapshot_stream(spark, landing_dir), wh, wh.path("_checkpoint")).awaitTermination()
    snapshots.write_snapshots(cards.filter(F.col("date") < "2024-06-15"), landing_dir)
    ingest.stream_daily_state_counts(ingest.snapshot_stream(spark, landing_dir), wh, wh.path("_checkpoint")).awaitTermination()
    expected = cards.groupBy("date", "state").agg(F.count(F.lit(1)).alias("cards"))
    assert _sorted(wh.table("daily_state_counts").select("date", "state", "cards")) == _sorted(expected)
