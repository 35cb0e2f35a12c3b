"""Audit how far the vocabularies of text sources lie apart, language by language.

Terms are runs of letters.  One byte table lowers A-Z and blanks everything that is no
letter, ``bytes.split`` yields the terms, and a ``Counter`` per document says how often each
occurs.  Tasks add these up per source before anything is shuffled, and only terms that occur
are stored.  Each source then has a smoothed share for every term of its language, in
billionths, and two shares p and q are (p - q)**2 / (p + q) apart.

Every pair of sources is compared over all terms, also those that neither uses.  The shares
are cut into tiles of some hundred sources and some thousand terms, so that a task holds two
small matrices whatever the number of sources, and terms that both sources of a pair lack
enter as one product.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot.operators.sizing import bounded_broadcast
from carlot.session import shared_dir
from carlot.sources.tables import read_table

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
TILE_SOURCES = 256
TILE_TERMS = 2048
HELD_TERMS = 500_000
# Letters of ASCII and all bytes of other characters belong to terms.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text."""
    return Counter(text.translate(TERM_BYTES).split())


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per language and source, added up until many terms are held."""
    uses, documents, held = defaultdict(Counter), defaultdict(Counter), 0
    for batch in batches:
        groups = zip(batch["lang"].to_pylist(), batch["source"].to_pylist())
        for group, text in zip(groups, batch["text"].cast(pa.binary())):
            counts = term_counts(text.as_py())
            held -= len(uses[group])
            uses[group].update(counts)
            held += len(uses[group])
            documents[group].update(counts.keys())
            if held > HELD_TERMS:
                yield _term_rows(uses, documents)
                uses, documents, held = defaultdict(Counter), defaultdict(Counter), 0
    yield _term_rows(uses, documents)


def _term_rows(uses: dict[tuple, Counter], documents: dict[tuple, Counter]) -> pa.RecordBatch:
    sizes = [len(counts) for counts in uses.values()]
    langs, sources = (np.repeat(np.array([group[i] for group in uses], object), sizes) for i in (0, 1))
    return pa.RecordBatch.from_arrays([
        pa.array(langs, pa.string()), pa.array(sources, pa.string()),
        pa.array(chain.from_iterable(uses.values()), pa.binary()).cast(pa.string()),
        pa.array((documents[group][term] for group, counts in uses.items() for term in counts), pa.int64()),
        pa.array(chain.from_iterable(counts.values() for counts in uses.values()), pa.int64()),
    ], ["lang", "source", "term", "documents", "uses"])


def share(uses: Column, total: Column, n_terms: Column) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus 1.  Decimals keep it exact for any count."""
    part = (uses + 2).cast("decimal(20)") * F.lit(SCALE).cast("decimal(10)")
    whole = (total + 2 * n_terms).cast("decimal(20)")
    return F.call_function("div", part, whole) + 1


def distance(p, q):
    """How far two shares lie apart; takes arrays of long integers."""
    return (p - q) ** 2 // (p + q)


def _tile_distances(tile: pd.DataFrame) -> pd.DataFrame:
    """Distances of all source pairs of a tile, summed over its terms.

    Rows without a term name the sources and carry the share of a term that the source lacks.
    The first block also counts, for all blocks at once, the terms that both lack.
    """
    sources = tile[tile["term"].isna()].drop_duplicates("source").reset_index(drop=True)
    entries = tile[tile["term"].notna()]
    terms, names = pd.factorize(entries["term"])
    base = sources["share"].to_numpy()
    shares = np.repeat(base[:, None], len(names), axis=1)
    shares[pd.Index(sources["source"]).get_indexer(entries["source"]), terms] = entries["share"].to_numpy()
    lang, block, low, high = tile[["lang", "block", "low", "high"]].iloc[0]
    lacking = (sources["n_terms"].to_numpy() if block == 0 else 0) - len(names)
    side, name = sources["side"].to_numpy(), sources["source"].to_numpy()
    parts = []
    for i in np.flatnonzero(side == low):
        others = np.flatnonzero((side == high) & (np.arange(len(side)) != i))
        value = distance(shares[i], shares[others]).sum(axis=1) + (distance(base[i], base[others]) * np.broadcast_to(lacking, len(side))[others])
        parts.append(pd.DataFrame({"lang": lang, "source": name[i], "other": name[others], "value": value}))
    pairs = pd.concat(parts) if parts else pd.DataFrame({"lang": [], "source": [], "other": [], "value": []})
    if low == high:
        return pairs
    return pd.concat([pairs, pairs.rename(columns={"source": "other", "other": "source"})])[["lang", "source", "other", "value"]]


def _pair_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Distance of every two sources of a language over all its terms: ``lang``, ``source``, ``other``, ``value``."""
    blocks = F.greatest(F.lit(1), F.ceil(F.col("n_terms") / TILE_TERMS)).cast("int")
    tiles = F.ceil(F.col("n_sources") / TILE_SOURCES).cast("int")
    columns = ["lang", "source", "term", "share", "n_terms", "n_sources", "block"]
    lacked = groups.withColumn("term", F.lit(None).cast("string")).withColumn("share", F.col("least_share")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    used = shares.withColumn("block", F.pmod(F.xxhash64("term"), blocks).cast("int"))
    cut = (
        used.select(columns).unionByName(lacked.select(columns))
        .withColumn("side", F.pmod(F.xxhash64("source"), tiles).cast("int"))
        .withColumn("beside", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .select("lang", "source", "term", "share", "n_terms", "block", "side",
                F.least("side", "beside").alias("low"), F.greatest("side", "beside").alias("high"))
    )
    sums = cut.groupBy("lang", "block", "low", "high").applyInPandas(_tile_distances, "lang string, source string, other string, value long")
    return sums.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
    min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
) -> DataFrame:
    """How the sources of each language differ: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Part ``pair`` has every other source of the language, the most distant first.  Part ``term``
    has the ``top_terms`` terms that the source uses more than its language does.  Ties go by
    item.  Only terms in at least ``min_documents`` documents of the language count.  Null texts,
    languages and sources count as empty ones.  Each row is a document, repeated rows too.  Other
    columns are ignored.  An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = (
        texts.mapInArrow(_count_batches, "lang string, source string, term string, documents long, uses long")
        .groupBy("lang", "source", "term").agg(F.sum("documents").alias("documents"), F.sum("uses").alias("uses")).checkpoint()
    )
    kept = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("uses").alias("lang_uses")).filter(
        F.col("documents") >= min_documents).drop("documents").checkpoint()
    used = counts.drop("documents").join(bounded_broadcast(kept, 500_000), ["lang", "term"]).checkpoint()
    groups = _groups(texts, used, kept).checkpoint()
    shares = (
        used.join(bounded_broadcast(groups, 500_000), ["lang", "source"])
        .withColumn("share", share(F.col("uses"), F.col("total"), F.col("n_terms")))
        .withColumn("lang_share", share(F.col("lang_uses"), F.col("lang_total"), F.col("n_terms")))
    )
    p, q = F.col("share"), F.col("lang_share")
    terms = shares.filter(p > q).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                        F.expr("(share - lang_share) * (share - lang_share) div (share + lang_share)").alias("value"))
    pairs = _pair_distances(shares, groups).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return terms.withColumn("rank", rank).filter(F.col("rank") <= top_terms).unionByName(pairs.withColumn("rank", rank))


def _groups(texts: DataFrame, used: DataFrame, kept: DataFrame) -> DataFrame:
    """Every source of every language with its number of term uses, the language's totals and the share of a term it lacks."""
    totals = used.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_uses").alias("lang_total"))
    sources = texts.select("lang", "source").distinct()
    numbers = sources.groupBy("lang").agg(F.count("*").alias("n_sources"))
    filled = sources.join(numbers, "lang").join(langs, "lang", "left").join(totals, ["lang", "source"], "left").na.fill(0)
    return filled.withColumn("least_share", F.when(F.col("n_terms") > 0, share(F.lit(0), F.col("total"), F.col("n_terms"))).otherwise(1))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the sources of all documents."""
    return source_divergence(read_table(spark, data_dir, "documents"))
