"""Parquet-backed warehouse tables under one root folder.

Each table has two folders, ``a`` and ``b``, and a marker file whose name says
which of them is current.  A rewrite fills the other folder and then renames the
marker, so readers see the old rows or the new ones, also after a crash halfway,
and a table may be rewritten from its own rows.  What lies in a folder is plain
Parquet that any Spark cluster can read.

The load jobs write a layer, read it back, and only then build the next layer
from what was written, which also cuts the lineage of long plans.  Appends are
preceded by anti joins, so a retried load adds nothing.  A table that does not
exist yet reads as an empty table with its declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlot.schemas import (
    CAR_DIM_SCHEMA,
    DATE_DIM_SCHEMA,
    DELIVERED_LINES_SCHEMA,
    LISTING_FACT_SCHEMA,
    LOCATION_DIM_SCHEMA,
    STAGED_LISTING_SCHEMA,
)
from carlot.session import file_system

# Declared schemas of the star schema, applied whenever those tables are read
# (partition columns would otherwise come back with inferred types).
DECLARED_SCHEMAS = {
    "date_dim": DATE_DIM_SCHEMA,
    "car_dim": CAR_DIM_SCHEMA,
    "location_dim": LOCATION_DIM_SCHEMA,
    "listing_fact": LISTING_FACT_SCHEMA,
    "listings_staging": STAGED_LISTING_SCHEMA,
    "waiting_listings": STAGED_LISTING_SCHEMA,
    "delivered_lines": DELIVERED_LINES_SCHEMA,
}

SLOTS = ("a", "b")
STATE_PREFIX = "_state-"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._borrowed: dict[str, DataFrame] = {}
        self._measured: dict[str, dict[str, int]] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def state(self, name: str) -> str | None:
        """The short text last stored under ``name`` with :meth:`set_state`."""
        fs, folder = file_system(self.spark, self.path(name))
        marks = fs.globStatus(file_system(self.spark, f"{self.path(name)}/{STATE_PREFIX}*")[1]) if fs.exists(folder) else None
        return marks[0].getPath().getName()[len(STATE_PREFIX):] if marks else None

    def set_state(self, name: str, state: str) -> None:
        """Store a short text under ``name``: one file, which a single rename changes."""
        before = self.state(name)
        fs, mark = file_system(self.spark, f"{self.path(name)}/{STATE_PREFIX}{state}")
        if before is None:
            fs.mkdirs(mark.getParent())
            fs.create(mark, False).close()
        elif before != state and not fs.rename(file_system(self.spark, f"{self.path(name)}/{STATE_PREFIX}{before}")[1], mark):
            raise OSError(f"cannot switch {self.path(name)} to {state}")

    def exists(self, name: str) -> bool:
        return self.state(name) is not None

    def folder(self, name: str) -> str:
        """Where the current rows of a table lie."""
        return f"{self.path(name)}/{self.state(name) or SLOTS[0]}"

    def size_bytes(self, name: str) -> int:
        """Bytes a stored table occupies (storage metadata only, no Spark job)."""
        fs, path = file_system(self.spark, self.folder(name))
        return int(fs.getContentSummary(path).getLength()) if fs.exists(path) else 0

    def measured(self, name: str) -> dict[str, int] | None:
        """What :meth:`replace` measured of a table's rows, as long as they have not changed since."""
        return self._measured.get(name)

    def stored_types(self, name: str) -> dict[str, str]:
        """Column types as the table's own files declare them, whatever schema it is read with."""
        return {f.name.lower(): f.dataType.simpleString() for f in self.spark.read.parquet(self.folder(name)).schema.fields}

    def borrow(self, rows: DataFrame, name: str) -> None:
        """Let a table begin with rows stored elsewhere, read in place; what is appended lies here.

        :meth:`size_bytes` does not count them, so borrow only what is never broadcast.
        """
        self._borrowed[name] = rows

    def borrowed(self, name: str) -> DataFrame | None:
        """The rows that a table began with, where they were borrowed."""
        return self._borrowed.get(name)

    def table(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a table back; an absent table with a known schema reads as empty."""
        own = self._stored(name, schema)
        return self._borrowed[name].unionByName(own) if name in self._borrowed else own

    def _stored(self, name: str, schema: T.StructType | None) -> DataFrame:
        schema = schema or DECLARED_SCHEMAS.get(name)
        if not self.exists(name):
            if schema is None:
                raise FileNotFoundError(self.path(name))
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.folder(name))
        return df.select(*schema.fieldNames()) if schema is not None else df

    def ensure(self, name: str, schema: T.StructType, partition_by: list[str] | None = None) -> DataFrame:
        """Create an empty table with ``schema`` if it does not exist yet; return the table."""
        if not self.exists(name):
            self._rewrite(self.spark.createDataFrame([], schema), name, partition_by)
        return self.table(name, schema)

    def append_new(self, df: DataFrame, name: str, keys: list[str]) -> DataFrame:
        """Insert-only merge: append the rows whose ``keys`` are not stored yet."""
        stored = self.table(name).select(*keys)
        return self.append(df.join(stored, keys, "left_anti"), name)

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None, measures: dict[str, Column] | None = None) -> DataFrame:
        """Rebuild a table in full and return it read back from storage; until that is done, the old rows stay.

        ``measures`` are aggregates taken on the way; :meth:`measured` has them.
        """
        watch = Observation() if measures else None
        self._rewrite(df.observe(watch, *[m.alias(k) for k, m in measures.items()]) if measures else df, name, partition_by)
        if watch:
            self._measured[name] = watch.get
        self._borrowed.pop(name, None)
        return self.table(name, DECLARED_SCHEMAS.get(name) or df.schema)

    def _rewrite(self, df: DataFrame, name: str, partition_by: list[str] | None) -> None:
        self._measured.pop(name, None)
        slot = SLOTS[self.state(name) == SLOTS[0]]
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(name)}/{slot}")
        self.set_state(name, slot)

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Append rows (already filtered to new ones) and return the whole table read back."""
        self._measured.pop(name, None)
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.folder(name))
        if not self.exists(name):
            self.set_state(name, SLOTS[0])
        return self.table(name)

    def broadcastable(self, name: str, max_bytes: int) -> DataFrame:
        """The stored table, marked for broadcast when its files are at most ``max_bytes``."""
        df = self.table(name)
        return F.broadcast(df) if self.size_bytes(name) <= max_bytes else df

    def replace_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> DataFrame:
        """Overwrite only the partitions present in ``df``; others are untouched."""
        self._measured.pop(name, None)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.folder(name))
        )
        if not self.exists(name):
            self.set_state(name, SLOTS[0])
        return self.table(name, DECLARED_SCHEMAS.get(name) or df.schema)
