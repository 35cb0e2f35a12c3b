"""Shards under a byte limit by extendible hashing.

A directory is indexed by the leading bits of each key's hash.  A shard starts as one
bucket for all keys; only a bucket over the byte limit is split on one more bit, until
every shard fits.  The directory is computed from byte sums per hash prefix, so the
documents themselves are read once for their sizes and never sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.operators.sizing import bounded_broadcast
from carlot.session import shared_dir
from carlot.sources.tables import read_table

SHARD_BYTES = 64 << 20
SPARE_BITS = 4
HASH_BITS = 60


def key_hash(key_col: str):
    """60 pseudo-random bits of a key, as a non-negative long."""
    return F.shiftrightunsigned(F.xxhash64(key_col), 64 - HASH_BITS)


def shard_directory(sizes: DataFrame, max_bytes: int = SHARD_BYTES) -> tuple[int, DataFrame]:
    """The directory for rows of ``hash`` and ``n_bytes``: its depth in bits, and one row per used entry.

    Columns: ``entry`` (the leading bits), ``shard`` (its bits as text, the empty text for a
    single shard) and ``shard_bytes``.  A bucket whose keys all have one hash cannot be split
    and stays over the limit.
    """
    shared_dir(sizes.sparkSession)
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    depth = min(HASH_BITS, math.ceil(math.log2(max(1.0, total / max_bytes))) + SPARE_BITS)
    while True:
        entries = (
            sizes.groupBy(F.shiftright("hash", HASH_BITS - depth).alias("entry"))
            .agg(F.sum("n_bytes").alias("n_bytes"), F.min("hash").alias("low"), F.max("hash").alias("high"))
            .checkpoint()
        )
        if depth == HASH_BITS or entries.filter((F.col("n_bytes") > max_bytes) & (F.col("low") < F.col("high"))).isEmpty():
            break
        depth = min(HASH_BITS, depth + SPARE_BITS)
    buckets = (
        entries.select("entry", "n_bytes", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("bits"))
        .withColumn("prefix", F.expr(f"shiftright(entry, {depth} - bits)"))
    )
    sums = buckets.groupBy("bits", "prefix").agg(F.sum("n_bytes").alias("shard_bytes"))
    fits = (F.col("shard_bytes") <= max_bytes) | (F.col("bits") == depth)
    first_fit = (
        buckets.drop("n_bytes").join(sums.filter(fits), ["bits", "prefix"])
        .groupBy("entry").agg(F.min(F.struct("bits", "prefix", "shard_bytes")).alias("s"))
    )
    name = F.when(F.col("s.bits") == 0, "").otherwise(F.expr("lpad(bin(s.prefix), s.bits, '0')"))
    return depth, first_fit.select("entry", name.alias("shard"), "s.shard_bytes").checkpoint()


def assign_shards(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Shard of every document: ``key_col``, ``n_bytes``, ``shard``, ``shard_bytes``.

    ``n_bytes`` is the text's UTF-8 length, 0 for null.  Rows with equal keys, null included,
    share a shard, which exceeds the limit only when one key alone does.  Repeated rows come
    back repeated; other input columns are ignored.  An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    sizes = docs.select(
        F.col(key_col).alias("key"), key_hash(key_col).alias("hash"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
    ).checkpoint()
    depth, directory = shard_directory(sizes, max_bytes)
    entry = F.shiftright("hash", HASH_BITS - depth)
    return sizes.withColumn("entry", entry).join(bounded_broadcast(directory), "entry").select(
        F.col("key").alias(key_col), "n_bytes", "shard", "shard_bytes")


def write_shards(docs: DataFrame, path: str, key_col: str = "doc_id", text_col: str = "text", max_bytes: int = SHARD_BYTES) -> None:
    """Write the documents as Parquet, one folder ``shard=...`` per shard, into a new folder.

    An input column named ``shard`` is replaced.
    """
    sizes = docs.select(key_hash(key_col).alias("hash"), F.coalesce(F.octet_length(text_col), F.lit(0)).alias("n_bytes"))
    depth, directory = shard_directory(sizes, max_bytes)
    row = docs.drop("shard").withColumn("_entry", F.shiftright(key_hash(key_col), HASH_BITS - depth))
    named = directory.select(F.col("entry").alias("_entry"), F.concat(F.lit("s"), "shard").alias("shard"))
    row.join(bounded_broadcast(named), "_entry").drop("_entry").repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of all documents, at most 64 MiB of text each."""
    return assign_shards(read_table(spark, data_dir, "documents"))
