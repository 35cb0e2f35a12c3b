"""Words of UTF-8 texts as arrays, so that a task handles a text without a loop over its words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
# Letters, digits and every byte of a character beyond ASCII belong to words.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
with np.errstate(over="ignore"):
    _POWERS = np.cumprod(np.concatenate(([np.uint64(1)], np.full(2 * PIECE_BYTES, _BASE))))
    _INVERSE_BASE = np.uint64(pow(int(_BASE), -1, 1 << 64))
    _INVERSES = np.cumprod(np.concatenate(([np.uint64(1)], np.full(2 * PIECE_BYTES, _INVERSE_BASE))))


def learning_fold(id_col: str):
    """Whether labels of a row may be learned from: crc32 of its id as text, modulo 5, is not 0."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 != 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, id_col: str, text_col: str, per_class: int) -> tuple[list[bytes], np.ndarray]:
    """Texts and labels of at most ``per_class`` labelled learning rows of each class, in the same order in every run.

    A text that comes several times counts once, with label 1 if any of its rows has it.
    """
    usable = labels.filter(F.col(label).isin(0, 1) & learning_fold(id_col)).select(id_col, F.col(label).alias("label"))
    chosen = usable.filter("label = 0").orderBy(F.xxhash64(id_col), id_col).limit(per_class).unionByName(
        usable.filter("label = 1").orderBy(F.xxhash64(id_col), id_col).limit(per_class))
    texts = docs.select(F.col(id_col), F.col(text_col).alias("text")).filter(F.col("text") != "")
    once = texts.join(F.broadcast(chosen), id_col).groupBy("text").agg(F.max("label").alias("label"), F.min(id_col).alias("first"))
    table = once.orderBy("first", "text").select("text", "label").toArrow()
    return table["text"].cast(pa.binary()).to_pylist(), table["label"].to_numpy().astype(float)


def _last_blank(text: bytes, start: int, end: int) -> int:
    """Position of the last space or line break between two positions, or -1."""
    return max(text.rfind(b" ", start, end), text.rfind(b"\n", start, end))


def pieces(text: bytes, overlap_words: int = 0) -> Iterator[bytes]:
    """A text in pieces of bounded size, cut at white space; each repeats the last words of the one before."""
    start = 0
    while len(text) - start > PIECE_BYTES:
        cut = _last_blank(text, start + 1, start + PIECE_BYTES)
        cut = cut if cut > start else start + PIECE_BYTES
        yield text[start:cut]
        back = cut
        for _ in range(overlap_words):
            earlier = _last_blank(text, start + PIECE_BYTES // 2, back)
            if earlier < 0:
                break
            back = earlier
        start = back
    yield text[start:]


def batches(texts: Iterator[bytes], overlap_words: int = 0) -> Iterator[tuple[list[int], list[bytes]]]:
    """Pieces of many texts, gathered up to the size of one piece, with the position of each one's text."""
    owners, held, size = [], [], 0
    for i, text in enumerate(texts):
        for piece in pieces(text, overlap_words):
            if held and size + len(piece) > PIECE_BYTES:
                yield owners, held
                owners, held, size = [], [], 0
            owners.append(i)
            held.append(piece)
            size += len(piece) + 1
    if held:
        yield owners, held


class Words:
    """Start and end of every word in joined texts, the text each belongs to, and hashes of its parts."""

    def __init__(self, texts: list[bytes]):
        joined = b"\n".join(texts) + b"\n"
        self.bytes = np.frombuffer(joined, np.uint8)
        inside = _IN_WORD[self.bytes]
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        self.start, self.end = edges[::2], edges[1::2]
        self.text_end = np.cumsum([len(t) + 1 for t in texts])
        self.first_word = np.searchsorted(self.start, np.concatenate(([0], self.text_end)))
        with np.errstate(over="ignore"):
            self._sums = np.concatenate(([np.uint64(0)], np.cumsum((self.bytes + np.uint64(1)) * _POWERS[: len(self.bytes)])))

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, length: int | None = None) -> np.ndarray:
        """64-bit hash of each whole word, or of its first ``length`` bytes (of all, if it has fewer)."""
        end = self.end if length is None else np.minimum(self.end, self.start + length)
        return ((self._sums[end] - self._sums[self.start]) * _INVERSES[self.start]) * _BASE
