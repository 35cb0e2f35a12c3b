"""Prepare a training corpus: filter, deduplicate, mask, mix and tokenise the documents.

Each stage takes the documents its predecessor kept and is stored before the next one
starts, so a lost executor costs at most one stage.  All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm import bpe, mixing, secrets, simhash, toxicity
from carlot.operators.sizing import bounded_broadcast
from carlot.session import scratch_path
from carlot.sources.tables import read_table

# A broadcast passes through the driver; more repeated rows than these are joined by a shuffle.
BROADCAST_REPEATED = 500_000


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents scored below 0.5; the model learns from the labels table.

    Null and empty texts are no insult and stay; repeated rows share their text's fate.  Without labels, and for an
    empty table, nothing is dropped.
    """
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    return docs.filter(toxicity.toxicity_score(model, spark) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, rows without an id last.

    Rows are told apart by their whole content, as ids may be missing or repeated.  Texts without words are near
    duplicates of each other, so one of them stays.  An empty table stays empty.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64(*docs.columns).alias("content"))
    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("doc"))
    groups = simhash.near_duplicates(docs.select(key.alias("key"), "text"), "key").groupBy("key").agg(
        F.min("component_id").alias("kept"), F.count("*").alias("n")).filter("key <> kept or n > 1").checkpoint()
    alone = rows.join(bounded_broadcast(groups.select("key"), BROADCAST_REPEATED), "key", "left_anti")
    repeated = groups.filter("key = kept").select("key")
    if not repeated.isEmpty():
        alone = alone.unionByName(rows.join(bounded_broadcast(repeated, BROADCAST_REPEATED), "key", "left_semi").dropDuplicates(["key"]))
    return alone.select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace live-looking secrets in the texts; every row stays, null texts and repeated rows too."""
    return secrets.mask_live_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source up to its target; a document may come twice.

    Documents without words cost nothing, and those of a null source form one.  Rows with equal ids are taken
    together.  An empty table gives an empty mix.
    """
    return mixing.mixed_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix, repeated rows included; a null or empty text has none."""
    return bpe.with_token_ids(docs).select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the tokenised corpus."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
