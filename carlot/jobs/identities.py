"""An index of the facts already stored, so that a load need not read them.

A fact is known by its car, place, price and distance.  The index holds a 128-bit hash of
these for every fact, in as many hash buckets as its size needs.  A small load scans it
against its own broadcast rows; a large one is shuffled into the same buckets.  Either way the
history is neither shuffled nor sorted.

Facts and index are two tables.  While a load appends to them, the index is marked as open,
and the next load first adds what an interrupted one left out.
"""

from __future__ import annotations

import math
import zlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.operators.warehouse import FACT_IDENTITY
from carlot.schemas import LISTING_FACT_SCHEMA
from carlot.session import file_system
from carlot.storage import SLOTS, Warehouse

INDEX = "fact_identities"
NEW_FACTS = "work/new_facts"
JOURNAL = "work/fact_append"
HASH = ["high", "low"]
BUCKET_BYTES = 64 << 20
# A bucket gets a file from every load; with more than this, or when it has outgrown its size, the index is rewritten.
MOST_FILES = 64


def with_hash(facts: DataFrame) -> DataFrame:
    """Add two independent 64-bit hashes of each fact's identity."""
    return facts.withColumns({"high": F.xxhash64(*FACT_IDENTITY), "low": F.xxhash64(F.lit("low"), *reversed(FACT_IDENTITY))})


class FactIndex:
    """The stored facts' identities: ``high``, ``low`` and the ``date_key`` of the fact."""

    def __init__(self, wh: Warehouse):
        self.wh, self.spark = wh, wh.spark
        if wh.state(INDEX) is None:
            indexed = wh.borrowed(INDEX) is not None or not wh.exists("listing_fact")
            self._write(None if indexed else with_hash(wh.table("listing_fact")), wh.size_bytes("listing_fact"))

    def rows(self) -> DataFrame:
        own, earlier = self.spark.table(self._registered(self.wh.state(INDEX))), self.wh.borrowed(INDEX)
        return own if earlier is None else own.unionByName(earlier)

    def unseen(self, candidates: DataFrame, small: bool) -> DataFrame:
        """Candidates that no stored fact equals; ``small`` ones are broadcast."""
        hashed = with_hash(candidates)
        asked = F.broadcast(hashed.select(*HASH)) if small else hashed.select(*HASH).hint("shuffle_hash")
        return hashed.join(self.rows().select(*HASH).join(asked, HASH, "left_semi"), HASH, "left_anti").select(*candidates.columns)

    def append(self, facts: DataFrame, n_bytes: int = 0) -> None:
        """Add the identities of new facts, which take ``n_bytes`` in storage.

        Where these no longer fit the buckets, and now and then, the index is rewritten into fitting ones.
        """
        state = self.wh.state(INDEX)
        fs, folder = file_system(self.spark, self._folder(state))
        stored, buckets = fs.getContentSummary(folder) if fs.exists(folder) else None, int(state.split("-")[1])
        files, length = (stored.getFileCount(), stored.getLength()) if stored else (0, 0)
        if files >= MOST_FILES * buckets or length + n_bytes > 4 * BUCKET_BYTES * buckets:
            self._write(self.spark.table(self._registered(state)).unionByName(with_hash(facts).select(*HASH, "date_key")), length + n_bytes)
        else:
            self._insert(with_hash(facts), state)

    def _write(self, rows: DataFrame | None, n_bytes: int) -> None:
        """Store the rows in the folder that is not in use, then switch to it."""
        state = self.wh.state(INDEX)
        fresh = f"{SLOTS[state is not None and state.startswith(SLOTS[0])]}-{max(1, math.ceil(n_bytes / BUCKET_BYTES))}"
        if rows is not None:
            self._insert(rows, fresh, overwrite=True)
        self.wh.set_state(INDEX, fresh)

    def _insert(self, rows: DataFrame, state: str, overwrite: bool = False) -> None:
        """Write one file per bucket that has rows."""
        buckets = int(state.split("-")[1])
        rows.select(*HASH, "date_key").repartition(buckets, *HASH).write.insertInto(self._registered(state), overwrite)

    def _folder(self, state: str) -> str:
        return f"{self.wh.path(INDEX)}/{state[0]}"

    def _registered(self, state: str) -> str:
        """Name under which the session's catalogue knows the index, with its buckets."""
        name = f"fact_identities_{zlib.crc32(f'{self._folder(state)} {state}'.encode()):08x}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (high BIGINT, low BIGINT, date_key BIGINT) USING parquet "
            f"CLUSTERED BY (high, low) INTO {state.split('-')[1]} BUCKETS LOCATION '{self._folder(state)}'")
        self.spark.catalog.refreshTable(name)
        return name


def store_facts(wh: Warehouse, index: FactIndex, facts: DataFrame) -> DataFrame:
    """Append new facts and their identities; return them, read back from storage."""
    added = wh.replace(facts, NEW_FACTS)
    wh.set_state(JOURNAL, "open")
    with ThreadPoolExecutor(max_workers=2) as pool:
        writes = [pool.submit(wh.append, by_date_key(added), "listing_fact", ["date_key"]), pool.submit(index.append, added, wh.size_bytes(NEW_FACTS))]
    for write in writes:
        write.result()
    wh.set_state(JOURNAL, "done")
    return added


def finish_interrupted(wh: Warehouse, index: FactIndex) -> None:
    """Store what a load that broke off while appending has left out of the facts or the index.

    Only the dates of its new facts are read.
    """
    if wh.state(JOURNAL) != "open":
        return
    added = with_hash(wh.table(NEW_FACTS, LISTING_FACT_SCHEMA))
    dates = F.broadcast(added.select("date_key").distinct())
    stored = with_hash(wh.table("listing_fact").join(dates, "date_key", "left_semi"))
    for missing, append in (
        (added.join(stored, HASH, "left_anti"), lambda rows: wh.append(by_date_key(rows), "listing_fact", ["date_key"])),
        (added.join(index.rows().select(*HASH), HASH, "left_anti"), index.append),
    ):
        append(wh.replace(missing.select(*LISTING_FACT_SCHEMA.fieldNames()), "work/missing_facts"))
    wh.set_state(JOURNAL, "done")


def by_date_key(rows: DataFrame) -> DataFrame:
    """Distribute fact rows for a write partitioned by ``date_key``.

    Adaptive execution splits a date that holds a large share of the rows.
    """
    return rows.hint("rebalance", "date_key")
