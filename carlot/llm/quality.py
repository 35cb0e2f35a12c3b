"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages.  Each passage is described by how it is written: letter case,
symbols, digits, repeated words, word lengths, line breaks.  A small network encodes every
passage, gated attention weighs them, and the weighted passage representation is scored.
Only document labels are needed: the attention learns which passages decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm.toxicity import Adam
from carlot.llm.words import Words, batches, labelled_sample, learning_fold
from carlot.sources.tables import read_table

PASSAGE_WORDS = 32
HIDDEN = 16
SAMPLE_PER_CLASS = 2000
EPOCHS, BAGS_PER_STEP, RATE = 40, 32, 0.01
THRESHOLD = 0.3

# Classes of bytes whose share in a passage is an input.
_CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "!?", "#$%&*@^~", "|<>{}[]\\/_=+", ".,;:", "\n\r", "\"'()-")
_CLASS_OF = np.full(256, len(_CLASSES), np.uint8)
for _i, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members.encode())] = _i
FEATURES = len(_CLASSES) + 6


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of every passage and the text it belongs to; a text without words has one passage."""
    words = Words(texts)
    counts = np.diff(words.first_word)
    per_text = np.maximum(1, -(-counts // PASSAGE_WORDS))
    text = np.repeat(np.arange(len(texts)), per_text)
    place = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    text_start = np.concatenate(([0], words.text_end[:-1]))
    first = words.first_word[text] + place * PASSAGE_WORDS
    last = np.minimum(first + PASSAGE_WORDS, words.first_word[text + 1])
    starts = np.append(words.start, len(words.bytes))
    begin = np.where(place == 0, text_start[text], starts[np.minimum(first, len(words))])
    size = np.maximum(np.diff(np.append(begin, len(words.bytes))), 1)
    rows = np.zeros((len(text), FEATURES), np.float32)
    classes = _CLASS_OF[words.bytes]
    for i in range(len(_CLASSES)):
        rows[:, i] = np.add.reduceat(classes == i, begin, dtype=np.int64) / size
    if len(words):
        hashes = words.hashes()
        lengths = (words.end - words.start).astype(float)
        # Texts lie more than a passage apart, so that no word repeats one of the text before.
        number = np.arange(len(words)) + np.repeat(np.arange(len(texts)), counts) * (PASSAGE_WORDS + 1)
        same = np.zeros((2, len(words)))
        same[0, 1:] = (hashes[1:] == hashes[:-1]) & (np.diff(number) == 1)
        order = np.lexsort((number, hashes))
        near = np.diff(number[order], prepend=-PASSAGE_WORDS) <= PASSAGE_WORDS
        same[1, order[1:]] = (hashes[order][1:] == hashes[order][:-1]) & near[1:]
        held = np.maximum(last - first, 1)
        for i, values in enumerate((same[0], same[1], lengths / 10, (lengths / 10) ** 2)):
            sums = np.concatenate(([0.0], np.cumsum(values)))
            rows[:, len(_CLASSES) + i] = (sums[last] - sums[first]) / held
    rows[:, -2] = np.minimum(last - first, PASSAGE_WORDS) / PASSAGE_WORDS
    rows[:, -1] = np.log1p(counts[text]) / 10
    return rows, text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class AttentionBag:
    """Encoder, gated attention and scorer of bags of passages."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        shapes = {"E": (FEATURES, HIDDEN), "V": (HIDDEN, HIDDEN), "U": (HIDDEN, HIDDEN), "a": (HIDDEN, 1), "o": (HIDDEN, 1)}
        self.weights = {k: rng.standard_normal(s) / np.sqrt(s[0]) for k, s in shapes.items()}
        self.weights |= {"e": np.zeros(HIDDEN), "c": np.zeros(1)}

    def encode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Representation of each passage, both factors of its gate, and its attention score."""
        w = self.weights
        hidden = np.tanh(rows @ w["E"] + w["e"])
        content, gate = np.tanh(hidden @ w["V"]), _sigmoid(hidden @ w["U"])
        return hidden, content, gate, (content * gate @ w["a"])[:, 0]

    def gradients(self, rows: np.ndarray, bag: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the cross entropy over bags; ``bag`` numbers each row's bag in rising order."""
        w = self.weights
        hidden, content, gate, score = self.encode(rows)
        first = np.searchsorted(bag, np.arange(len(truth)))
        weight = np.exp(score - np.maximum.reduceat(score, first)[bag])
        weight /= np.add.reduceat(weight, first)[bag]
        pooled = np.add.reduceat(weight[:, None] * hidden, first)
        slope = (_sigmoid((pooled @ w["o"] + w["c"])[:, 0]) - truth) / len(truth)
        d_pooled = slope[:, None] * w["o"][:, 0]
        d_weight = (hidden * d_pooled[bag]).sum(axis=1)
        d_score = (weight * (d_weight - np.add.reduceat(weight * d_weight, first)[bag]))[:, None]
        d_content = d_score * w["a"][:, 0] * gate * (1 - content**2)
        d_gate = d_score * w["a"][:, 0] * content * gate * (1 - gate)
        d_hidden = weight[:, None] * d_pooled[bag] + d_content @ w["V"].T + d_gate @ w["U"].T
        d_inner = d_hidden * (1 - hidden**2)
        return {
            "o": pooled.T @ slope[:, None], "c": slope.sum(keepdims=True), "a": (content * gate).T @ d_score,
            "V": hidden.T @ d_content, "U": hidden.T @ d_gate, "E": rows.T @ d_inner, "e": d_inner.sum(axis=0),
        }


@dataclass
class QualityModel:
    """The network with the scaling of its inputs, or a constant where labels show one class only."""

    net: AttentionBag | None
    mean: np.ndarray | None = None
    spread: np.ndarray | None = None
    constant: float = 0.0

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each whole text.

        Long texts come in pieces; their attention sums are carried along, so the result is that
        of all passages together.
        """
        if self.net is None:
            return np.full(len(texts), self.constant)
        total, pooled = np.zeros(len(texts)), np.zeros((len(texts), HIDDEN))
        for owners, held in batches(iter(texts)):
            rows, piece = passages(held)
            hidden, _, _, score = self.net.encode((rows - self.mean) / self.spread)
            weight = np.exp(np.clip(score, -50, 50))
            text = np.array(owners)[piece]
            np.add.at(total, text, weight)
            np.add.at(pooled, text, weight[:, None] * hidden)
        w = self.net.weights
        return _sigmoid(((pooled / total[:, None]) @ w["o"] + w["c"])[:, 0])


def train(texts: list[bytes], labels: np.ndarray, label_share: float | None = None, seed: int = 5) -> QualityModel:
    """Fit the model to labelled texts; without examples of both labels every score is the share of label 1, or 0."""
    if not len(labels) or labels.min() == labels.max():
        return QualityModel(None, constant=float(labels.mean()) if len(labels) else 0.0)
    rows, text = [], []
    for owners, held in batches(iter(texts)):
        piece_rows, piece = passages(held)
        rows.append(piece_rows)
        text.append(np.array(owners)[piece])
    rows, text = np.concatenate(rows), np.concatenate(text)
    mean, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-3
    rows = (rows - mean) / spread
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    net, rng = AttentionBag(seed), np.random.default_rng(seed)
    adam = Adam(net.weights, RATE)
    for _ in range(max(EPOCHS, min(400, 40_000 // len(texts)))):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BAGS_PER_STEP):
            bags = order[at : at + BAGS_PER_STEP]
            inside = np.concatenate([np.arange(first[b], first[b + 1]) for b in bags])
            bag = np.repeat(np.arange(len(bags)), first[bags + 1] - first[bags])
            adam.update(net.gradients(rows[inside], bag, labels[bags]))
    return QualityModel(net, mean, spread)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Quality of every whole text: ``id_col``, ``held_out``, ``score``, ``predicted`` (1 from a score of 0.3).

    Trained on at most 2,000 labelled rows of each class, chosen by a hash of their ids.  One row
    per input row, repeated rows repeated; null and empty texts are scored as texts without words.
    Columns of the input other than the id and the text are never read.  Labels other than 0 and 1
    are ignored.  An empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        train(*labelled_sample(docs, labels, "quality", id_col, text_col, SAMPLE_PER_CLASS)))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.value.score([t or b"" for t in texts.cast(pa.binary()).to_pylist()]))

    return docs.select(
        F.col(id_col), (~learning_fold(id_col)).alias("held_out"), score(text_col).alias("score"),
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learned from the labels table."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
