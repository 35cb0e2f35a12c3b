"""Mine collocations: phrases whose words occur together more often than apart.

Counting every n-gram of a large corpus by name would move each of them.  Misra-Gries
summaries find the frequent ones first, by hash.  Each part of the hash space has one summary.
Its capacity exceeds the part's number of n-grams divided by the frequency threshold, so what
it takes off its counters stays below the threshold and every frequent n-gram survives.
Summaries of pieces of the corpus are merged by adding their counters and taking the surplus
off all of them.  Survivors set bits in a filter of fixed size, and a second pass counts
exactly, by name, those n-grams that pass it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot.operators.sizing import bounded_broadcast
from carlot.session import shared_dir
from carlot.sources.tables import read_table

MOST_WORDS = 3
MIN_COUNT = 10
SHADOW_PERCENT = 50
TOP_PHRASES = 2000
SCORE_SCALE = 1_000_000
UNKNOWN_LANG = "und"
# Text per summary: about half as many n-grams, and at a threshold of 10 a twentieth as many counters.
SUMMARY_BYTES = 16 << 20
FILTER_BITS = 28
BUCKET_BITS = 15
CHUNK_BYTES = 4 << 20
# Counters per row.  Tasks receive ten thousand rows at a time, so rows stay small.
ROW_COUNTERS = 128
# Byte 255 never occurs in UTF-8, so it can mark where a piece ends.
END = b"\xff"
PIECE_BYTES = bytes(255 if chr(b) in ".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Chunk:
    """The words of some texts of one language, and the hashes of their n-grams."""

    def __init__(self, lang: str, texts: list[bytes]):
        self.tokens = END.join(texts).replace(END, b" \xff ").split()
        coded = pa.array(self.tokens, pa.binary()).dictionary_encode()
        self.codes = coded.indices.to_numpy()
        self.words = coded.dictionary.to_numpy(zero_copy_only=False)
        self.lang = lang

    def ngrams(self, most_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, where its n-grams begin and the hash of each; none crosses the end of a piece."""
        if not len(self.codes):
            return
        inside = (self.words != END)[self.codes]
        word_hashes = pd.util.hash_array(self.words, categorize=False)[self.codes]
        starts = np.flatnonzero(inside)
        hashes = np.full(len(starts), pd.util.hash_array(np.array([self.lang], object))[0])
        for n in range(1, most_words + 1):
            if n > 1:
                whole = starts + n - 1 < len(inside)
                whole[whole] = inside[starts[whole] + n - 1]
                starts, hashes = starts[whole], hashes[whole]
            hashes = (hashes ^ word_hashes[starts + n - 1]) * _MIX
            hashes ^= hashes >> np.uint64(29)
            yield n, starts, hashes

    def counted(self, starts: np.ndarray, n: int) -> tuple[list[bytes], np.ndarray]:
        """The different n-grams among those that begin at ``starts``, and how often each occurs there."""
        same = self.codes[starts].astype(np.int64)
        for at in range(1, n):
            same = pd.factorize(same)[0] * np.int64(len(self.words)) + self.codes[starts + at]
        same, _ = pd.factorize(same)
        counts = np.bincount(same)
        first = np.zeros(len(counts), np.int64)
        first[same] = starts
        return [b" ".join(self.tokens[i : i + n]) for i in first.tolist()], counts


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """Texts gathered by language, some megabytes at a time; a longer text is cut at ends of pieces."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
            whole = text.as_py().translate(PIECE_BYTES)
            start = 0
            while start < len(whole):
                cut = whole.find(END, start + CHUNK_BYTES)
                cut = len(whole) if cut < 0 else cut
                held.setdefault(lang, []).append(whole[start:cut])
                size += cut - start
                start = cut
                if size >= CHUNK_BYTES:
                    yield from (Chunk(*texts) for texts in held.items())
                    held, size = {}, 0
    yield from (Chunk(*texts) for texts in held.items())


def _summarise(part_bits: int, most_words: int):
    """Per chunk and part of the hash space, a row with the number of n-grams, then rows with their hashes and counts."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            hashes = np.sort(np.concatenate([np.zeros(0, np.uint64), *[h for _, _, h in chunk.ngrams(most_words)]]))
            first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
            counts = np.diff(first, append=len(hashes)).astype(np.int32)
            hashes = hashes[first]
            parts = (hashes >> np.uint64(64 - part_bits)).astype(np.int32) if part_bits else np.zeros(len(hashes), np.int32)
            edges = np.flatnonzero(np.diff(parts, prepend=-1))
            mass = np.add.reduceat(counts, edges, dtype=np.int64) if len(edges) else edges
            yield _summary_rows(parts[edges], mass, [None] * len(edges), [None] * len(edges))
            cuts = np.union1d(edges, np.arange(0, len(parts), ROW_COUNTERS))
            spans = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(parts)]))
            yield _summary_rows(parts[cuts], [None] * len(cuts), [hashes[a:b].tobytes() for a, b in spans], [counts[a:b].tobytes() for a, b in spans])

    return summarise


def _summary_rows(parts, mass, hashes, counts) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(parts, pa.int32()), pa.array(mass, pa.int64()), pa.array(hashes, pa.binary()), pa.array(counts, pa.binary())],
        ["part", "mass", "hashes", "counts"])


class Summary:
    """A Misra-Gries summary: no n-gram occurs more often than its counter, or 0 without one, plus ``taken_off``."""

    def __init__(self, capacity: int):
        self.capacity, self.taken_off = capacity, 0
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._added: list[tuple[np.ndarray, np.ndarray]] = []
        self._n_added = 0

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        self._added.append((hashes, counts))
        self._n_added += len(hashes)
        if self._n_added > self.capacity:
            self.merge()

    def merge(self) -> None:
        """Add up all counters; if they are too many, take the largest surplus one off all of them."""
        same, self.hashes = pd.factorize(np.concatenate([self.hashes, *[h for h, _ in self._added]]))
        self.counts = np.bincount(same, np.concatenate([self.counts, *[c for _, c in self._added]]), len(self.hashes)).astype(np.int64)
        self._added, self._n_added = [], 0
        if len(self.counts) > self.capacity:
            surplus = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            left = self.counts > surplus
            self.hashes, self.counts = self.hashes[left], self.counts[left] - surplus
            self.taken_off += surplus

    def frequent(self, min_count: int) -> np.ndarray:
        """Hashes of all n-grams that may occur ``min_count`` times."""
        self.merge()
        return self.hashes[self.counts + self.taken_off >= min_count]


def _merge_summaries(min_count: int):
    """Filter slots of the n-grams that may be frequent; the rows come sorted by part, sizes before counters."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = mass = summary = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != part:
                    if summary:
                        yield _slots(summary.frequent(min_count))
                    part, mass, summary = row["part"], 0, None
                if row["mass"] is not None:
                    mass += row["mass"]
                    continue
                summary = summary or Summary(mass // min_count + 1)
                summary.add(np.frombuffer(row["hashes"], np.uint64), np.frombuffer(row["counts"], np.int32))
        if summary:
            yield _slots(summary.frequent(min_count))

    return merge


def _slots(hashes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array((hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64))], ["slot"])


def frequent_filter(texts: DataFrame, most_words: int, min_count: int) -> np.ndarray:
    """Bits for the hashes of all n-grams that may occur ``min_count`` times: 2**28 of them, 32 MiB, at any corpus size."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part_bits = max(0, math.ceil(math.log2(max(1, n_bytes) / SUMMARY_BYTES)))
    summaries = texts.mapInArrow(_summarise(part_bits, most_words), "part int, mass long, hashes binary, counts binary")
    slots = summaries.repartition("part").sortWithinPartitions("part", F.col("mass").isNull()).mapInArrow(_merge_summaries(min_count), "slot long")
    buckets = slots.groupBy(F.shiftright("slot", BUCKET_BITS).alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("slot").bitwiseAND((1 << BUCKET_BITS) - 1)).alias("bits"))
    bits = np.zeros((1 << (FILTER_BITS - BUCKET_BITS), 1 << (BUCKET_BITS - 3)), np.uint8)
    for row in buckets.toLocalIterator():
        bits[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def frequent_ngrams(texts: DataFrame, most_words: int = MOST_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """Exact counts of all n-grams that occur ``min_count`` times in their language: ``lang``, ``words``, ``phrase``, ``n``.

    A row with 0 words has the number of all words of a language.  ``texts`` has ``lang`` and ``text``, neither null.
    """
    shared_dir(texts.sparkSession)
    shared = texts.sparkSession.sparkContext.broadcast(frequent_filter(texts, most_words, min_count))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for chunk in chunks(batches):
            for n, starts, hashes in chunk.ngrams(most_words):
                slots = hashes >> np.uint64(64 - FILTER_BITS)
                may_be = bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1
                names, counts = chunk.counted(starts[may_be > 0], n)
                if n == 1:
                    yield _count_rows(chunk.lang, 0, [b""], np.array([len(starts)]))
                yield _count_rows(chunk.lang, n, names, counts)

    counts = texts.mapInArrow(count, "lang string, words int, phrase string, n long").groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return counts.filter((F.col("n") >= min_count) | (F.col("words") == 0)).checkpoint()


def _count_rows(lang: str, words: int, names: list[bytes], counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array([lang] * len(names), pa.string()), pa.array([words] * len(names), pa.int32()),
        pa.array(names, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()),
    ], ["lang", "words", "phrase", "n"])


def _joined(words: Column, start, length) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most_words: int = MOST_WORDS,
    min_count: int = MIN_COUNT, shadow_percent: int = SHADOW_PERCENT, top: int = TOP_PHRASES,
) -> DataFrame:
    """The ``top`` collocations of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase has 2 to ``most_words`` words of one piece, the text between two marks of
    punctuation or line ends, and occurs ``a`` times, at least ``min_count``.  Cut in two, its
    parts occur ``l`` and ``r`` times; the score is a * a / (l * r) in millionths, rounded down,
    at the cut where that is lowest.  A phrase is dropped when a longer one that contains it
    occurs at least ``shadow_percent`` as often.  ``n`` counts the words of the language.  Ties
    go to the more frequent phrase, then by name.  Null texts count as empty, a null language as
    ``und``.  Repeated rows count repeatedly; other columns are ignored.  An empty table gives an
    empty result.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN_LANG)).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    counts = frequent_ngrams(texts, most_words, min_count)
    phrases = counts.filter("words > 1").withColumnRenamed("n", "a").withColumn("split", F.split("phrase", " "))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("words") - length + 1), lambda start: _joined(F.col("split"), start, length))))
    longer = phrases.filter("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = phrases.join(longer, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * shadow_percent))
    cuts = alone.select("lang", "phrase", "a", "split", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", _joined(F.col("split"), 1, F.col("cut")).alias("left"),
        _joined(F.col("split"), F.col("cut") + 1, F.col("words")).alias("right"))
    parts = bounded_broadcast(counts.filter(F.col("words").between(1, most_words - 1)).select("lang", "phrase", "n"), 500_000)
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.withColumnsRenamed({"phrase": side, "n": name}), ["lang", side])
    wide = {c: F.col(c).cast("decimal(16)") for c in "alr"}
    score = F.call_function("div", wide["a"] * wide["a"] * F.lit(SCORE_SCALE).cast("decimal(7)"), wide["l"] * wide["r"])
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    totals = counts.filter("words = 0").select("lang", "n")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (
        scored.select("lang", "phrase", "a", "best.l", "best.r", "best.score").withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top)
        .join(bounded_broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of two and three words in all documents, by language."""
    return collocations(read_table(spark, data_dir, "documents"))
