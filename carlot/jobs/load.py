"""Loading snapshots into the warehouse: staging, dimensions, fact, wide table.

``load_batch`` is the one write path.  It stages a batch of raw cards, grows
the three dimensions, writes them and reads them back, then appends the new
fact rows and rebuilds the wide table.  Each layer's data tests run right
after the layer is written.  Because every append is preceded by an anti join
against what is already stored, re-running a batch (a retry, a replayed
snapshot or a replayed streaming micro-batch) adds nothing and changes no key.

``build_warehouse`` is a backfill: one batch holding every snapshot, which
gives the same tables as loading the dates one by one, oldest first.

A location counts as known on every date only once the load that added it has
finished.  Until then ``open_locations`` remembers the date it is known from, so a
load retried after a crash resolves the same listings as one that never failed.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.checks.core import enforce, quality_report
from carlot.checks.warehouse import (
    coordinate_tests,
    dimension_tests,
    fact_tests,
    staging_tests,
    wide_table_tests,
)
from carlot.jobs.identities import FactIndex, finish_interrupted, store_facts
from carlot.operators.keys import current_max_key
from carlot.operators.sizing import spread_small_scan
from carlot.operators.staging import dedupe_gazetteer, geocode, seen_from, split_staged, stage_listings
from carlot.operators.warehouse import (
    fact_candidates,
    new_cars,
    new_dates,
    new_locations,
    resolvable_listings,
    unresolvable_listings,
    wide_table,
)
from carlot.schemas import (
    CAR_DIM_SCHEMA,
    DATE_DIM_SCHEMA,
    GAZETTEER_SCHEMA,
    LISTING_FACT_SCHEMA,
    LOCATION_DIM_SCHEMA,
    STAGED_LISTING_SCHEMA,
)
from carlot.storage import Warehouse

log = logging.getLogger(__name__)

# Bound on a stored dimension's compressed size below which it is broadcast.
DIMENSION_BROADCAST_BYTES = 64 * 1024 * 1024


DIMENSION_KEYS = {"date_dim": "date_key", "car_dim": "car_key", "location_dim": "location_key"}


def _max_key(wh: Warehouse, name: str, key: str) -> int:
    """Largest stored key of a dimension; a dimension not written yet starts at 0."""
    return current_max_key(wh.table(name), key) if wh.exists(name) else 0


@dataclass
class BatchResult:
    """What one load added: the fact rows inserted (read back from a work table)."""

    new_facts: DataFrame
    reports: list


def load_gazetteer(wh: Warehouse, gazetteer: DataFrame) -> DataFrame:
    """Replace the gazetteer table with the fixed-schema reference list."""
    typed = gazetteer.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in GAZETTEER_SCHEMA.fields])
    return wh.replace(typed, "australian_suburbs")


def _collect_report(tests, layer: str) -> list:
    rows = quality_report(tests).collect()
    for row in rows:
        if row["should_warn"]:
            log.warning("data test %s/%s: %s failures (%s layer)", row["model"], row["test"], row["failures"], layer)
    return rows


class _LayerTests:
    """Runs each layer's data tests right after the layer is written.

    With ``fail_on_error`` the tests run before the next layer starts and a
    failure stops the load.  Otherwise they run as concurrent Spark jobs on a
    background thread (they only read tables already written), overlapping
    the next layer's work; the reports are gathered at the end of the load.
    """

    def __init__(self, enabled: bool, fail_on_error: bool):
        self.enabled = enabled
        self.fail_on_error = fail_on_error
        self.pool = ThreadPoolExecutor(max_workers=2) if enabled and not fail_on_error else None
        self.pending = []
        self.reports: list = []

    def run(self, tests, layer: str) -> None:
        if not self.enabled:
            return
        if self.fail_on_error:
            self.reports += enforce(quality_report(tests))
        else:
            self.pending.append(self.pool.submit(_collect_report, tests, layer))

    def finish(self) -> list:
        for future in self.pending:
            self.reports += future.result()
        self.close()
        return self.reports

    def close(self) -> None:
        """Stop the background tests (used when the load itself fails)."""
        if self.pool is not None:
            self.pool.shutdown(wait=True, cancel_futures=True)
            self.pool = None


def load_batch(
    wh: Warehouse,
    raw: DataFrame,
    as_of,
    *,
    on_error: str = "quarantine",
    keep_raw: bool = False,
    run_tests: bool = True,
    fail_on_error: bool = False,
    rebuild_obt: bool = True,
    dates_continue: bool = False,
) -> BatchResult:
    """Apply a batch of raw listing cards (any number of snapshot dates) to the warehouse.

    The gazetteer must already be loaded (:func:`load_gazetteer`).
    ``keep_raw`` truncates and rewrites the ``listings_raw`` table with the
    batch, as a daily load does; a backfill reads its source in place.
    With ``dates_continue`` more cards of the same dates may come in later batches:
    listings whose location is not known yet then wait for them.
    """
    checks = _LayerTests(run_tests, fail_on_error)
    try:
        return _load_layers(wh, raw, as_of, checks, on_error, keep_raw, rebuild_obt, dates_continue)
    finally:
        checks.close()


def _load_layers(wh: Warehouse, raw: DataFrame, as_of, checks: _LayerTests, on_error: str, keep_raw: bool,
                 rebuild_obt: bool, dates_continue: bool) -> BatchResult:
    if keep_raw:
        raw = wh.replace(raw, "listings_raw")

    # Staging layer: staged rows, quarantine and the suburbs seen are stored together and selected from there.
    combined = wh.replace(stage_listings(spread_small_scan(raw), on_error=on_error, n_cards=raw.count()).combined, "work/staged_all")
    staged_rows, quarantined = split_staged(combined)
    staged = wh.replace(staged_rows, "listings_staging")
    wh.replace(quarantined, "quarantine/stage_listings")
    gazetteer_best = dedupe_gazetteer(wh.table("australian_suburbs"))
    if wh.size_bytes("australian_suburbs") <= DIMENSION_BROADCAST_BYTES:
        gazetteer_best = F.broadcast(gazetteer_best)
    located = wh.replace(
        geocode(seen_from(combined), gazetteer_best).select("suburb", "state", "first_date", "latitude", "longitude"),
        "work/located",
    )
    locations_staging = wh.replace(located.select("suburb", "state", "latitude", "longitude"), "locations_staging")
    checks.run(staging_tests(staged, locations_staging, wh.stored_types("listings_staging"), wh.measured("listings_staging")), "staging")

    # Dimensions: append new natural keys, then read the tables back.
    starts = {name: _max_key(wh, name, key) for name, key in DIMENSION_KEYS.items()}
    date_dim = wh.ensure("date_dim", DATE_DIM_SCHEMA)
    car_dim = wh.ensure("car_dim", CAR_DIM_SCHEMA)
    location_dim = wh.ensure("location_dim", LOCATION_DIM_SCHEMA)
    date_dim = wh.append(new_dates(staged, date_dim, starts["date_dim"]), "date_dim")
    car_dim = wh.append(new_cars(staged, car_dim, starts["car_dim"]), "car_dim")
    fresh_locations = new_locations(located, location_dim, starts["location_dim"])
    if wh.exists("open_locations"):
        unfinished = wh.table("open_locations").join(location_dim.select("location_key"), "location_key", "left_semi")
        fresh_locations = fresh_locations.unionByName(unfinished)
    wh.replace(wh.replace(fresh_locations, "work/new_locations"), "open_locations")
    unstored = wh.table("work/new_locations").join(location_dim.select("location_key"), "location_key", "left_anti")
    location_dim = wh.append(unstored.select(*location_dim.columns), "location_dim")
    checks.run(dimension_tests(date_dim, car_dim, location_dim) + coordinate_tests(location_dim), "dimensions")

    # Fact: first sightings not yet stored.  Dimensions are broadcast when their
    # stored size is small (location pairs are bounded by the gazetteer).
    locations = wh.broadcastable("location_dim", DIMENSION_BROADCAST_BYTES)
    known_from = wh.broadcastable("work/new_locations", DIMENSION_BROADCAST_BYTES).select("suburb", "state", "known_from")
    if dates_continue:
        staged = _with_waiting(wh, staged, locations, known_from)
    resolved = resolvable_listings(staged, locations, known_from)
    wh.ensure("listing_fact", LISTING_FACT_SCHEMA, partition_by=["date_key"])
    candidates = wh.replace(
        fact_candidates(
            resolved,
            wh.broadcastable("date_dim", DIMENSION_BROADCAST_BYTES),
            wh.broadcastable("car_dim", DIMENSION_BROADCAST_BYTES),
            staged.count(),
        ),
        "work/fact_candidates",
    )
    index = FactIndex(wh)
    finish_interrupted(wh, index)
    small = wh.size_bytes("work/fact_candidates") <= DIMENSION_BROADCAST_BYTES
    added = store_facts(wh, index, index.unseen(candidates, small))
    fact = wh.table("listing_fact")
    # The tested key includes the date, so older partitions need no second look.
    written = F.broadcast(added.select("date_key").distinct())
    checks.run(fact_tests(fact.join(written, "date_key", "left_semi")), "fact")
    wh.replace(wh.spark.createDataFrame([], fresh_locations.schema), "open_locations")

    if rebuild_obt:
        obt = rebuild_wide_table(wh, as_of)
        checks.run(wide_table_tests(obt, wh.measured("listings_obt")), "wide table")
    return BatchResult(added, checks.finish())


def _with_waiting(wh: Warehouse, staged: DataFrame, locations: DataFrame, known_from: DataFrame) -> DataFrame:
    """The batch's listings and those of the same dates that still wait for their location.

    What stays unresolved replaces the waiting listings of these dates only.
    """
    waiting = wh.ensure("waiting_listings", STAGED_LISTING_SCHEMA, partition_by=["date"])
    dates = F.broadcast(staged.select("date").distinct())
    earlier = waiting.join(dates, "date", "left_semi")
    # The staged rows are distinct and stored already.
    together = staged if earlier.isEmpty() else wh.replace(staged.unionByName(earlier).distinct(), "work/listings_to_resolve")
    # Few rows over many dates: hash them so that the folders are written in parallel.
    still = unresolvable_listings(together, locations, known_from).repartition(wh.spark.sparkContext.defaultParallelism, "date")
    wh.replace_partitions(still, "waiting_listings", ["date"])
    return together


def rebuild_wide_table(wh: Warehouse, as_of, months: int = 3) -> DataFrame:
    """Replace ``listings_obt`` from the stored fact and dimensions."""
    # The averages have at most one row per car (per state), so they are small
    # whenever the car dimension is; the location dimension is bounded by the gazetteer.
    small = wh.size_bytes("car_dim") * 16 <= DIMENSION_BROADCAST_BYTES
    obt = wide_table(
        wh.table("listing_fact", LISTING_FACT_SCHEMA),
        wh.table("date_dim", DATE_DIM_SCHEMA),
        wh.broadcastable("car_dim", DIMENSION_BROADCAST_BYTES),
        wh.broadcastable("location_dim", DIMENSION_BROADCAST_BYTES),
        as_of,
        months,
        broadcast_averages=small,
    )
    return wh.replace(obt, "listings_obt")


def build_warehouse(wh: Warehouse, raw: DataFrame, gazetteer: DataFrame, as_of, **options) -> BatchResult:
    """Backfill every snapshot in ``raw`` into an empty (or existing) warehouse."""
    load_gazetteer(wh, gazetteer)
    return load_batch(wh, raw, as_of, **options)


def apply_snapshot(wh: Warehouse, raw_day: DataFrame, as_of, **options) -> BatchResult:
    """One day's incremental load; re-applying the same day adds nothing."""
    options.setdefault("keep_raw", True)
    return load_batch(wh, raw_day, as_of, **options)
