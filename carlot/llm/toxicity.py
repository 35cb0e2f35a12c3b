"""Toxicity by a bidirectional gated recurrent network with attention pooling.

A text is read in overlapping windows of words.  Each word enters the network with word and
character inputs: how strongly the whole word, and its openings of several lengths, were tied
to the label in the learning rows.  Openings let the network judge inflected and compound
words it has never seen.  Two gated recurrent layers read the window in both directions,
attention pools their states, and a text is as toxic as its worst window.  The network is
trained in numpy on a bounded sample: from a document labelled toxic it learns the window it
finds worst, from a clean one the windows it finds hardest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm.words import Words, batches, labelled_sample, learning_fold
from carlot.sources.tables import read_table

WINDOW, STRIDE = 32, 16
HIDDEN = 8
OPENINGS = (3, 4, 5, 6, 7, 8, 9)
INPUTS = 1 + len(OPENINGS)
TABLE_BITS = 20
WINDOWS_AT_ONCE = 2048
TEXTS_AT_ONCE = 64
SAMPLE_PER_CLASS = 1500
EPOCHS, BATCH, RATE = 8, 64, 0.01


def _slots(words: Words) -> np.ndarray:
    """Table slot of each word (first column) and each of its openings; a missing opening has slot 0."""
    shift = np.uint64(64 - TABLE_BITS)
    slots = np.zeros((len(words), INPUTS), np.int32)
    slots[:, 0] = (words.hashes() * np.uint64(0xD6E8FEB86659FD93)) >> shift
    length = words.end - words.start
    for i, n in enumerate(OPENINGS, 1):
        slots[:, i] = np.where(length >= n, (words.hashes(n) >> shift).astype(np.int32), 0)
    return slots


def _evidence(with_label: np.ndarray, without: np.ndarray, share: float) -> np.ndarray:
    """Smoothed log odds of the label given a table slot, less the overall log odds; 0 for an unseen slot."""
    odds = np.log((with_label + share) / (without + 1 - share)) - np.log(share / (1 - share))
    return (np.clip(odds, -4, 6) / 3).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class WindowNet:
    """The recurrent network on windows: arrays of inputs (window, word, input) and a mask of real words."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        h = HIDDEN

        def start(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.weights = {
            "Wf": start(INPUTS, 3 * h), "Wb": start(INPUTS, 3 * h), "bf": np.zeros(3 * h, np.float32), "bb": np.zeros(3 * h, np.float32),
            "Uf": start(h, 3 * h), "Ub": start(h, 3 * h), "A": start(2 * h, h), "v": start(h, 1), "o": start(2 * h, 1),
            "c": np.zeros(1, np.float32),
        }

    def _direction(self, x: np.ndarray, mask: np.ndarray, side: str, keep: bool):
        """Hidden states of one direction; ``x`` holds projected inputs, first axis the word."""
        h, U = HIDDEN, self.weights["U" + side]
        state = np.zeros((x.shape[1], h), np.float32)
        states, cache = np.empty((len(x), x.shape[1], h), np.float32), []
        for t in range(len(x)) if side == "f" else reversed(range(len(x))):
            inner = state @ U
            gates = _sigmoid(x[t, :, : 2 * h] + inner[:, : 2 * h])
            z, r = gates[:, :h], gates[:, h:]
            new = np.tanh(x[t, :, 2 * h :] + r * inner[:, 2 * h :])
            move = mask[t] * (1 - z)
            if keep:
                cache.append((t, state, z, r, new, inner[:, 2 * h :]))
            state = state + move * (new - state)
            states[t] = state
        return states, cache

    def forward(self, projected: tuple[np.ndarray, np.ndarray], mask: np.ndarray, keep: bool = False):
        """Logit of each window."""
        w = self.weights
        mask = mask.T[:, :, None].astype(np.float32)
        sides = [self._direction(x, mask, side, keep) for x, side in zip(projected, "fb")]
        states = np.concatenate([s for s, _ in sides], axis=2)
        hidden = np.tanh(states @ w["A"])
        score = np.where(mask > 0, hidden @ w["v"], -1e9)
        weight = np.exp(score - score.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = (weight * states).sum(axis=0)
        return (pooled @ w["o"] + w["c"])[:, 0], (mask, sides, states, hidden, weight, pooled)

    def project(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w = self.weights
        return inputs @ w["Wf"] + w["bf"], inputs @ w["Wb"] + w["bb"]

    def gradients(self, inputs: np.ndarray, mask: np.ndarray, truth: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the weighted cross entropy, by back-propagation through time."""
        w, h = self.weights, HIDDEN
        x = inputs.transpose(1, 0, 2)
        logit, (m, sides, states, hidden, weight, pooled) = self.forward(self.project(x), mask, keep=True)
        slope = (importance * (_sigmoid(logit) - truth) / len(truth)).astype(np.float32)[:, None]
        grad = {"o": pooled.T @ slope, "c": slope.sum(axis=0)}
        d_pooled = slope @ w["o"].T
        d_weight = (states * d_pooled).sum(axis=2, keepdims=True)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        grad["v"] = np.einsum("tbh,tbo->ho", hidden, d_score)
        d_hidden = d_score * w["v"][:, 0] * (1 - hidden**2)
        grad["A"] = np.einsum("tbs,tbh->sh", states, d_hidden)
        d_states = weight * d_pooled + d_hidden @ w["A"].T
        for i, side in enumerate("fb"):
            U = w["U" + side]
            dU, dW, db = np.zeros_like(U), np.zeros_like(w["W" + side]), np.zeros(3 * h, np.float32)
            d_state = np.zeros((len(truth), h), np.float32)
            for t, before, z, r, new, inner in reversed(sides[i][1]):
                d_state = d_state + d_states[t][:, i * h : (i + 1) * h]
                d_new = d_state * m[t] * (1 - z) * (1 - new**2)
                d_z = -d_state * m[t] * (new - before) * z * (1 - z)
                d_r = d_new * inner * r * (1 - r)
                d_inner = np.concatenate([d_z, d_r, d_new * r], axis=1)
                d_x = np.concatenate([d_z, d_r, d_new], axis=1)
                dU += before.T @ d_inner
                dW += x[t].T @ d_x
                db += d_x.sum(axis=0)
                d_state = d_state * (1 - m[t] * (1 - z)) + d_inner @ U.T
            grad |= {"U" + side: dU, "W" + side: dW, "b" + side: db}
        return grad


class Adam:
    """Adam updates of a dictionary of weights."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        for name, g in gradients.items():
            self.mean[name] += 0.1 * (g - self.mean[name])
            self.square[name] += 0.001 * (g * g - self.square[name])
            mean = self.mean[name] / (1 - 0.9**self.step)
            self.weights[name] -= self.rate * mean / (np.sqrt(self.square[name] / (1 - 0.999**self.step)) + 1e-8)


def window_places(first_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and text of every window: overlapping ones up to the end of each text, one for an empty text."""
    count = np.diff(first_word)
    windows = 1 + np.maximum(0, -(-(count - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(count)), windows)
    place = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    return first_word[text] + place * STRIDE, first_word[text + 1], text


@dataclass
class ToxicityModel:
    """What a task needs to score texts: the evidence table and the network, or a constant without labels."""

    table: np.ndarray
    net: WindowNet | None
    constant: float = 0.0

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of the label for each text: that of its worst window."""
        result = np.full(len(texts), self.constant if self.net is None else 0.0)
        for owners, held in batches(iter(texts), WINDOW) if self.net else ():
            words = Words(held)
            projected = self.net.project(self.table[_slots(words)])
            padded = [np.concatenate([p, np.zeros((WINDOW, p.shape[1]), np.float32)]) for p in projected]
            logits, text = _window_logits(self.net, padded, words.first_word)
            np.maximum.at(result, np.array(owners)[text], _sigmoid(logits.astype(float)))
        return result


def _window_logits(net: WindowNet, padded: list[np.ndarray], first_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first, end, text = window_places(first_word)
    logits = []
    for at in range(0, len(first), WINDOWS_AT_ONCE):
        index = first[None, at : at + WINDOWS_AT_ONCE] + np.arange(WINDOW)[:, None]
        mask = (index < end[None, at : at + WINDOWS_AT_ONCE]).T
        index = np.minimum(index, len(padded[0]) - 1)
        logits.append(net.forward(tuple(np.take(p, index, axis=0) for p in padded), mask)[0])
    return np.concatenate(logits), text


def _learning_logits(net: WindowNet, flat: np.ndarray, first_word: np.ndarray) -> np.ndarray:
    """Logits of all windows, some texts at a time, so that their projected inputs stay small."""
    logits = []
    for at in range(0, len(first_word) - 1, TEXTS_AT_ONCE):
        words = first_word[at : at + TEXTS_AT_ONCE + 1]
        inputs = flat[words[0] : words[-1] + WINDOW]
        logits.append(_window_logits(net, list(net.project(inputs)), words - words[0])[0])
    return np.concatenate(logits)


def train(texts: list[bytes], labels: np.ndarray, seed: int = 3) -> ToxicityModel:
    """Fit the model to labelled lower-case texts.

    A document's own label is left out of the evidence its words carry while it is learned from.
    Without examples of both labels every score is the share of label 1, or 0 without any.
    """
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel(np.zeros(0, np.float32), None, float(labels.mean()) if len(labels) else 0.0)
    share = float(np.clip(labels.mean(), 0.05, 0.95))
    slots = [np.concatenate([_slots(Words(held)) for _, held in batches(iter([text]))]) for text in texts]
    size = 1 << TABLE_BITS
    counts = np.zeros((2, size), np.float32)
    for rows, label in zip(slots, labels):
        counts[int(label), np.unique(rows)] += 1
    counts[:, 0] = 0
    first_word = np.concatenate(([0], np.cumsum([len(rows) for rows in slots])))
    flat = np.zeros((first_word[-1] + WINDOW, INPUTS), np.float32)
    for i, label in enumerate(labels):
        rows, slots[i] = slots[i], None
        own = (rows != 0).astype(np.float32)
        flat[first_word[i] : first_word[i + 1]] = _evidence(counts[1][rows] - own * label, counts[0][rows] - own * (1 - label), share)
    first, end, text = window_places(first_word)
    net, rng = WindowNet(seed), np.random.default_rng(seed)
    adam = Adam(net.weights, RATE)
    strength = np.add.reduceat(np.maximum(flat.max(axis=1), 0), np.minimum(first, len(flat) - 1))
    for epoch in range(EPOCHS):
        if epoch:
            strength = _learning_logits(net, flat, first_word)
        order = np.lexsort((-strength, text))
        place = np.arange(len(order)) - np.searchsorted(text[order], text[order])
        chosen = order[(place < np.where(labels[text[order]] > 0, 1, 2)) | ((labels[text[order]] == 0) & (rng.random(len(order)) < 0.02))]
        chosen = np.tile(chosen, max(1, 4000 // len(chosen)))
        rng.shuffle(chosen)
        for at in range(0, len(chosen), BATCH):
            rows = chosen[at : at + BATCH]
            index = first[rows][:, None] + np.arange(WINDOW)
            mask = index < end[rows][:, None]
            truth = labels[text[rows]]
            adam.update(net.gradients(flat[np.minimum(index, len(flat) - 1)], mask, truth, np.ones(len(rows))))
    table = _evidence(counts[1], counts[0], share)
    table[0] = 0
    return ToxicityModel(table, net)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label: str = "toxic") -> ToxicityModel:
    """Train on at most 1,500 labelled rows of each class, chosen by a hash of their ids."""
    return train(*labelled_sample(docs.withColumn(text_col, F.lower(text_col)), labels, label, id_col, text_col, SAMPLE_PER_CLASS))


def toxicity_score(model: ToxicityModel, spark: SparkSession, text_col: str = "text"):
    """Column with the toxicity of a text, from 0 to 1; null and empty texts are scored as texts without words."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score([t or b"" for t in texts.cast(pa.binary()).to_pylist()]))

    return score(F.lower(text_col))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity of every whole text: ``id_col``, ``held_out``, ``score``, ``predicted`` (1 from a score of 0.5).

    One row per input row, repeated rows repeated.  Columns of the input other than the id and
    the text are never read.  Labels other than 0 and 1 are ignored.  An empty table gives an
    empty result.
    """
    model = fit(docs, labels, id_col, text_col)
    return docs.select(
        F.col(id_col), (~learning_fold(id_col)).alias("held_out"), toxicity_score(model, docs.sparkSession, text_col).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels table."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
