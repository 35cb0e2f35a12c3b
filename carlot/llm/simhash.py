"""SimHash near-duplicate groups through a Gray-ordered hierarchical index.

Every text gets a 64-bit fingerprint by majority vote over its word shingles.
Texts are near duplicates when their fingerprints differ in at most ``max_bits``
bits, directly or through a chain of such texts.

Two fingerprints that differ in at most k bits agree on at least one of k + 1
bit blocks, so each distinct fingerprint is sent once per block to the task that
holds its block value.  There the fingerprints are sorted by Gray rank, which puts
similar bit patterns side by side, and an index is built bottom-up: a node keeps
the bits all its members share, as a mask and a pattern.  The search walks pairs
of nodes from the roots.  Differences between shared bits accumulate on the way
down, and a pair of whole groups is dropped once they exceed ``max_bits``.  A pair
of groups already known to be one component is dropped too, so thousands of close
copies cost little more than a few, and a task returns one link per member, never
all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm.components import component_roots
from carlot.session import shared_dir
from carlot.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
FANOUT = 16
PAIRS_AT_ONCE = 1 << 15
SPLIT_ROWS = 1024


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of one UTF-8 text, unsigned; 0 when it has no word.

    ``bytes.lower`` and ``bytes.split`` touch ASCII letters and ASCII white space
    only.  Repeated shingles vote repeatedly; a text with fewer words than a
    shingle votes once, as a whole.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[s:e], HASH_SEED) for s, e in zip(starts[: len(words) - last].tolist(), ends[last:].tolist())]
    votes = np.zeros(64, np.int64)
    packed = np.array(hashes, dtype="<u8")
    for at in range(0, len(packed), 1 << 16):
        rows = packed[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(packed), bitorder="little").view("<u8")[0])


def fingerprint_column(text: str, shingle_words: int = SHINGLE_WORDS):
    """The fingerprint of a text column as a signed long; a null text counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = (fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words)
                  for t in texts.cast(pa.binary()))
        return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return fingerprints(F.col(text))


def near_duplicate_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that join distinct fingerprints ``fp`` into their components.

    Within one block value each member links to one representative, which keeps the
    components whole without listing all pairs.
    """
    cuts = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    blocks = prints.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("block"),
                 F.shiftrightunsigned("fp", lo).bitwiseAND((1 << (hi - lo)) - 1).alias("value"))
        for i, (lo, hi) in enumerate(zip(cuts, cuts[1:]))
    ])).alias("b")).select("fp", "b.*")
    schema = "a long, b long"
    return _split_crowded(blocks).repartition("block", "value", "cell").sortWithinPartitions(
        "block", "value", "cell").mapInArrow(_linker(max_bits), schema)


def _split_crowded(blocks: DataFrame) -> DataFrame:
    """Add ``cell``: crowded block values are cut into parts, and each pair of parts is a cell.

    A value is crowded when it holds far more fingerprints than the average one.
    Any two of its fingerprints still meet in exactly the cells of their parts.
    """
    sizes = blocks.groupBy("block", "value").agg(F.count("*").alias("n")).checkpoint()
    mean = sizes.agg(F.avg("n")).first()[0] or 0.0
    part_rows = int(SPLIT_ROWS + 4 * mean)
    crowded = sizes.filter(F.col("n") > part_rows).withColumn("parts", F.ceil(F.col("n") / part_rows).cast("int"))
    part = F.pmod(F.xxhash64("fp"), F.coalesce("parts", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("other")
    return (
        blocks.join(crowded.drop("n"), ["block", "value"], "left")
        .select("fp", "block", "value", part.alias("part"), other)
        .select("fp", "block", "value",
                (F.least("part", "other") * 100_000 + F.greatest("part", "other")).alias("cell"))
    )


def _linker(max_bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if parts:
            table = pa.Table.from_batches(parts)
            fp = table["fp"].to_numpy().view(np.uint64)
            change = np.zeros(len(fp), bool)
            for name in ("block", "value", "cell"):
                column = table[name].to_numpy()
                change[1:] |= column[1:] != column[:-1]
            a, b = local_links(fp, np.cumsum(change), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return link


def gray_rank(fp: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the reflected Gray sequence."""
    rank = fp.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _Level:
    """One level of the index: node i covers children first[i] .. first[i + 1] of the level below."""

    def __init__(self, first: np.ndarray, group: np.ndarray, ones: np.ndarray, zeros: np.ndarray):
        self.first, self.group, self.ones, self.zeros = first, group, ones, zeros

    @classmethod
    def over(cls, group: np.ndarray, ones: np.ndarray, zeros: np.ndarray) -> _Level:
        place = np.arange(len(group)) - np.searchsorted(group, group)
        first = np.flatnonzero(place % FANOUT == 0)
        return cls(np.append(first, len(group)), group[first],
                   np.bitwise_and.reduceat(ones, first), np.bitwise_and.reduceat(zeros, first))


def local_links(fp: np.ndarray, group: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of every fingerprint to one representative of its component within its group.

    ``group`` numbers the groups in rising order.  Only fingerprints of one group are compared.
    """
    order = np.lexsort((gray_rank(fp), group))
    fp, group = fp[order], group[order]
    levels = [_Level(np.arange(len(fp) + 1), group, fp, ~fp)]
    while len(levels) == 1 or len(levels[-1].group) > len(np.unique(group)):
        below = levels[-1]
        levels.append(_Level.over(below.group, below.ones, below.zeros))
    label = np.arange(len(fp))
    roots = np.arange(len(levels[-1].group))
    stack = [(len(levels) - 1, roots, roots)]
    while stack:
        depth, x, y = stack.pop()
        if len(x) > PAIRS_AT_ONCE:
            stack.append((depth, x[PAIRS_AT_ONCE:], y[PAIRS_AT_ONCE:]))
            x, y = x[:PAIRS_AT_ONCE], y[:PAIRS_AT_ONCE]
        level = levels[depth]
        apart = np.bitwise_count((level.ones[x] & level.zeros[y]) | (level.zeros[x] & level.ones[y]))
        near = apart <= max_bits
        x, y = x[near], y[near]
        if depth == 0:
            label = _merge(label, x, y)
            continue
        open_pairs = ~_one_component(levels, depth, label, x, y)
        x, y = x[open_pairs], y[open_pairs]
        below_x, below_y = _child_pairs(level.first, x, y)
        same = below_y - below_x <= 1
        stack.append((depth - 1, below_x[~same], below_y[~same]))
        stack.append((depth - 1, below_x[same], below_y[same]))
    linked = np.flatnonzero(label != np.arange(len(fp)))
    return fp[linked], fp[label[linked]]


def _one_component(levels: list[_Level], depth: int, label: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether all members of both nodes of a pair already carry the same label."""
    if not len(x):
        return np.zeros(0, bool)
    first = levels[depth].first
    for lower in range(depth - 1, 0, -1):
        first = levels[lower].first[first]
    low = np.minimum.reduceat(label, first[:-1])
    high = np.maximum.reduceat(label, first[:-1])
    return (low[x] == high[x]) & (low[y] == high[y]) & (low[x] == low[y])


def _child_pairs(first: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a child of x and a child of y, each unordered pair once."""
    across = first[y + 1] - first[y]
    count = (first[x + 1] - first[x]) * across
    pair = np.repeat(np.arange(len(x)), count)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
    a, b = first[x][pair] + place // across[pair], first[y][pair] + place % across[pair]
    keep = a <= b
    return a[keep], b[keep]


def _merge(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Labels after joining the components of each pair: every member carries the least index."""
    while True:
        low, high = np.minimum(label[x], label[y]), np.maximum(label[x], label[y])
        differ = low < high
        if not differ.any():
            return label
        x, y = x[differ], y[differ]
        np.minimum.at(label, high[differ], low[differ])
        while True:
            jumped = label[label]
            if np.array_equal(jumped, label):
                break
            label = jumped


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Near-duplicate group of every document: ``id_col``, ``fingerprint``, ``component_id``.

    ``component_id`` is the smallest id reachable through links, the document's own
    included, so documents with equal values are one group.  Null, empty and blank
    texts have fingerprint 0 and form a group.  Repeated rows come back repeated; rows
    without an id are dropped, as nothing could refer to them.  Other columns of the
    input are ignored.  An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    prints = (
        docs.filter(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), fingerprint_column(text_col, shingle_words).alias("fp"))
        .checkpoint()
    )
    distinct = prints.groupBy("fp").agg(F.min("id").alias("least")).checkpoint()
    roots = component_roots(near_duplicate_links(distinct.select("fp"), max_bits))
    # All of these grow with the corpus, so none is broadcast; stored ones let adaptive execution split a large group.
    rooted = distinct.join(roots.hint("merge"), distinct["fp"] == roots["node"], "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root")).checkpoint()
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id")).checkpoint()
    groups = rooted.join(smallest.hint("merge"), "root").select("fp", "component_id")
    return prints.join(groups.hint("merge"), "fp").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the corpus: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
