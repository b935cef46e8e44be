"""Masked pseudo-likelihood of documents under a bidirectional window network.

Every word is predicted from the words on both sides of it, and the log-probabilities of all
words add up to the document's pseudo-log-likelihood (Salazar, Liang, Nguyen and Kirchhoff,
"Masked Language Model Scoring", 2020).  Fluent text scores high per word, word salad low.

Three passes over all documents:

1. Count words; the most frequent ones are the vocabulary, all others are rare and share one
   class, the unknown word.
2. Train.  Each task takes its documents in turn and learns to predict every word; the network
   never sees the word in the gap, so none has to be masked.  The tasks start from the same
   weights, and their average, weighted by words, is the model.
3. Score every word of every document.  A rare word has the probability of the unknown word
   times its own share of all rare words, from a join with the word counts.

The network adds up the vectors of the words around the gap, each scaled by its distance,
and predicts the word in two steps: its class, then the word within the class (Goodman,
"Classes for Fast Maximum Entropy Training", 2001).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialstream.llm.word_hashes import TextBlock, mix, text_blocks, word_hashes
from socialstream.session import cut_lineage

PIECE = 1 << 14
WORDS_AT_ONCE = 1 << 13


@dataclass(frozen=True)
class Shape:
    """Sizes of the network.

    The vocabulary has ``classes * class_size`` words, numbered from 1.  Number 0 is any
    unknown word, in a class of its own, and one past the last is the edge of a text.
    """

    classes: int = 48
    class_size: int = 64
    width: int = 16
    window: int = 2

    @property
    def words(self) -> int:
        return self.classes * self.class_size

    def parts(self) -> dict[str, tuple[int, ...]]:
        return {
            "vectors": (self.words + 2, self.width), "scales": (2 * self.window, self.width),
            "class_weights": (self.classes + 1, self.width), "class_bias": (self.classes + 1,),
            "word_weights": (self.classes, self.class_size, self.width), "word_bias": (self.classes, self.class_size),
        }


def _views(flat: np.ndarray, shape: Shape) -> dict[str, np.ndarray]:
    views, at = {}, 0
    for name, size in shape.parts().items():
        views[name] = flat[at : at + int(np.prod(size))].reshape(size)
        at += int(np.prod(size))
    return views


def first_weights(unknown: float, counts: np.ndarray, shape: Shape) -> np.ndarray:
    """Small random vectors, and biases that predict every word by its frequency."""
    flat = np.zeros(sum(int(np.prod(s)) for s in shape.parts().values()), np.float32)
    part, random = _views(flat, shape), np.random.default_rng(11)
    for name in ("vectors", "class_weights", "word_weights"):
        part[name][...] = random.normal(0, 0.1, part[name].shape)
    part["scales"][...] = 1.0
    frequency = (np.append(counts, np.zeros(shape.words - len(counts))) + 0.5).reshape(shape.classes, shape.class_size)
    by_class = np.append(unknown + 0.5, frequency.sum(axis=1))
    part["class_bias"][...] = np.log(by_class / by_class.sum())
    part["word_bias"][...] = np.log(frequency / frequency.sum(axis=1, keepdims=True))
    return flat


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
    return logits


def _chosen(logits: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The log-softmax of one column in each row."""
    value = logits[np.arange(len(column)), column]
    top = logits.max(axis=1)
    logits -= top[:, None]
    np.exp(logits, out=logits)
    return value - top - np.log(logits.sum(axis=1))


class WindowNetwork:
    """The network on a flat weight vector."""

    def __init__(self, flat: np.ndarray, shape: Shape):
        self.flat, self.shape, self.part = flat, shape, _views(flat, shape)
        self.squares = None

    def _place(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and place in it of every word; the unknown word is class 0."""
        return (number + self.shape.class_size - 1) // self.shape.class_size, (number - 1) % self.shape.class_size

    def _hidden(self, context: np.ndarray) -> np.ndarray:
        total = np.zeros((len(context), self.shape.width), np.float32)
        for i, scale in enumerate(self.part["scales"]):
            total += self.part["vectors"][context[:, i]] * scale
        return np.tanh(total)

    def log_probs(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log-probability of every target word between its context words."""
        hidden = self._hidden(context)
        group, member = self._place(target)
        logits = hidden @ self.part["class_weights"].T
        logits += self.part["class_bias"]
        result = _chosen(logits, group)
        order = np.argsort(group.astype(np.uint16), kind="stable")
        cuts = np.searchsorted(group[order], np.arange(1, self.shape.classes + 2))
        for c in np.flatnonzero(np.diff(cuts)).tolist():
            rows = order[cuts[c] : cuts[c + 1]]
            logits = hidden[rows] @ self.part["word_weights"][c].T
            logits += self.part["word_bias"][c]
            result[rows] += _chosen(logits, member[rows])
        return result

    def train(self, context: np.ndarray, target: np.ndarray, rate: float) -> None:
        """One step of adaptive gradient descent on a batch."""
        if self.squares is None:
            self.squares = np.full_like(self.flat, 1e-4)
        slopes = np.zeros_like(self.flat)
        slope, part, size = _views(slopes, self.shape), self.part, len(target)
        hidden = self._hidden(context)
        group, member = self._place(target)
        error = np.exp(_log_softmax(hidden @ part["class_weights"].T + part["class_bias"]))
        error[np.arange(size), group] -= 1
        slope["class_weights"][...], slope["class_bias"][...] = error.T @ hidden, error.sum(axis=0)
        back = error @ part["class_weights"]
        order = np.argsort(group.astype(np.uint16), kind="stable")
        cuts = np.searchsorted(group[order], np.arange(1, self.shape.classes + 2))
        for c in np.flatnonzero(np.diff(cuts)).tolist():
            rows = order[cuts[c] : cuts[c + 1]]
            error = np.exp(_log_softmax(hidden[rows] @ part["word_weights"][c].T + part["word_bias"][c]))
            error[np.arange(len(rows)), member[rows]] -= 1
            slope["word_weights"][c], slope["word_bias"][c] = error.T @ hidden[rows], error.sum(axis=0)
            back[rows] += error @ part["word_weights"][c]
        back *= 1 - hidden * hidden
        for i, scale in enumerate(part["scales"]):
            slope["scales"][i] = (back * part["vectors"][context[:, i]]).sum(axis=0)
        words, order = context.T.ravel(), np.argsort(context.T.ravel(), kind="stable")
        each = (back[None, :, :] * part["scales"][:, None, :]).reshape(-1, self.shape.width)[order]
        begins = np.flatnonzero(np.diff(words[order], prepend=-1))
        slope["vectors"][words[order][begins]] = np.add.reduceat(each, begins)
        slopes /= size
        self.squares += slopes * slopes
        self.flat -= rate * slopes / np.sqrt(self.squares)


class _Reader:
    """Turns texts into word numbers and their contexts."""

    def __init__(self, vocabulary: np.ndarray, shape: Shape):
        order = np.argsort(vocabulary)
        self.hashes, self.numbers, self.shape = vocabulary[order], order + 1, shape

    def read(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Context and number of every word, per row the index of its first word, and the word hashes."""
        hashes, first = word_hashes(block)
        at = np.searchsorted(self.hashes, hashes)
        at[at == len(self.hashes)] = 0
        number = np.where(self.hashes[at] == hashes, self.numbers[at], 0) if len(self.hashes) else np.zeros(len(hashes), np.int64)
        window, row = self.shape.window, np.repeat(np.arange(block.rows), np.diff(first))
        place = np.arange(len(number)) + window * (row + 1)
        padded = np.full(len(number) + window * (block.rows + 1), self.shape.words + 1, np.int64)
        padded[place] = number
        around = [o for o in range(-window, window + 1) if o]
        return np.stack([padded[place + o] for o in around], axis=1), number, first, hashes


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n``: how often every word hash occurs in the column ``text`` of all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_hashes(block)[0] for block in text_blocks(batch.column(0))]
            words, counts = np.unique(np.concatenate(found or [np.empty(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _average(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(w.as_buffer(), np.float32) * n.as_py() for w, n in zip(table["weights"], table["words"]))
    words = sum(table["words"].to_pylist())
    return pa.table({"piece": table["piece"][:1], "words": pa.array([words], pa.float64()), "weights": pa.array([(total / words).astype(np.float32).tobytes()], pa.binary())})


def train_network(
    texts: DataFrame, shape: Shape = Shape(), rate: float = 0.1, batch_words: int = 8192
) -> tuple[np.ndarray, np.ndarray, DataFrame, int]:
    """What :func:`score_texts` needs, learned from ``key, text`` rows.

    The vocabulary (word hashes by frequency), the weights, the counts ``word, n`` of all rare
    words, and their sum.
    """
    counts = cut_lineage(count_words(texts))
    top = counts.orderBy(F.desc("n"), "word").limit(shape.words).collect()
    vocabulary = np.array([r["word"] for r in top], np.int64).view(np.uint64)
    known = np.array([r["n"] for r in top], np.float64)
    everything = counts.agg(F.sum("n")).first()[0] or 0
    unknown = everything - int(known.sum())
    start = first_weights(unknown, known, shape)
    last = top[-1] if top else {"n": 0, "word": 0}
    rare = counts.where((F.col("n") < last["n"]) | ((F.col("n") == last["n"]) & (F.col("word") > last["word"])))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, network, words, task = _Reader(vocabulary, shape), WindowNetwork(start.copy(), shape), 0, 0
        held = (np.empty((0, 2 * shape.window), np.int64), np.empty(0, np.int64))
        for batch in batches:
            keys = batch.column(0).to_numpy().view(np.uint64)
            for block in text_blocks(batch.column(1)):
                context, number, first, _ = reader.read(block)
                row = np.repeat(np.arange(block.rows), np.diff(first))
                place = (np.arange(len(number)) - first[row]).astype(np.uint64)
                draw = mix(keys[block.first_row + row] + place * np.uint64(0xA0761D6478BD642F))
                shuffled = np.argsort(draw)
                held = np.concatenate([held[0], context[shuffled]]), np.concatenate([held[1], number[shuffled]])
                task ^= int(keys[block.first_row]) & 0xFFFF
                while len(held[1]) >= batch_words:
                    network.train(held[0][:batch_words], held[1][:batch_words], rate)
                    words, held = words + batch_words, (held[0][batch_words:], held[1][batch_words:])
        if len(held[1]):
            network.train(*held, rate)
            words += len(held[1])
        if words:
            pieces = range(0, len(start), PIECE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(pieces)), pa.int32()), pa.array([task] * len(pieces), pa.int32()), pa.array([float(words)] * len(pieces)),
                 pa.array([network.flat[p : p + PIECE].tobytes() for p in pieces], pa.binary())], ["piece", "task", "words", "weights"]
            )

    # Averaged in two steps, so that no group holds the weights of all tasks of a large run.
    learned = texts.select("key", "text").mapInArrow(learn, "piece int, task int, words double, weights binary")
    some = learned.withColumn("share", F.pmod("task", F.lit(1024))).groupBy("piece", "share").applyInArrow(_average, "piece int, words double, weights binary")
    pieces = some.groupBy("piece").applyInArrow(_average, "piece int, words double, weights binary").collect()
    weights = b"".join(r["weights"] for r in sorted(pieces, key=lambda r: r["piece"]))
    return vocabulary, np.frombuffer(weights, np.float32) if pieces else start, rare, unknown


def score_texts(
    docs: DataFrame, vocabulary: np.ndarray, weights: np.ndarray, rare: DataFrame, unknown: int,
    shape: Shape = Shape(), id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Pseudo-log-likelihood of every whole text: ``id_col, words, log_likelihood, per_word``.

    ``per_word`` is the mean over the words.  A null text, or one without words, has 0 words,
    likelihood 0 and a null mean.  A word that was not there in training counts as one seen
    once.  Every row gets its own result; other columns are ignored; an empty table gives an
    empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per text with what the network says, and one per rare word of it."""
        reader, network = _Reader(vocabulary, shape), WindowNetwork(weights, shape)
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for block in text_blocks(batch.column(2)):
                context, number, first, hashes = reader.read(block)
                logs = np.zeros(len(number) + 1)
                for a in range(0, len(number), WORDS_AT_ONCE):
                    part = slice(a, a + WORDS_AT_ONCE)
                    logs[1:][part] = network.log_probs(context[part], number[part])
                key, others = keys[block.first_row : block.first_row + block.rows], np.flatnonzero(number == 0)
                none = len(others)
                # The texts' own rows get scattered join keys, so that they do not meet in one task.
                words = np.concatenate([mix(key.astype(np.uint64)), hashes[others]]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([key, np.repeat(key, np.diff(first))[others]])), pa.array(words),
                     pa.concat_arrays([batch.column(1).slice(block.first_row, block.rows), pa.nulls(none, batch.column(1).type)]),
                     pa.concat_arrays([pa.array(np.diff(first).astype(np.int64)), pa.nulls(none, pa.int64())]),
                     pa.concat_arrays([pa.array(np.diff(np.cumsum(logs)[first])), pa.nulls(none, pa.float64())])], ["row", "word", "id", "words", "logs"]
                )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    parts = rows.mapInArrow(score, f"row bigint, word bigint, id {kind}, words bigint, logs double").join(rare, "word", "left")
    share = F.log(F.coalesce("n", F.lit(1)) / F.lit(float(max(unknown, 1))))
    whole = parts.groupBy("row").agg(F.first("id", True).alias("id"), F.max("words").alias("words"), F.sum(F.coalesce("logs", share)).alias("log_likelihood"))
    mean = F.when(F.col("words") > 0, F.col("log_likelihood") / F.col("words"))
    return whole.select(F.col("id").alias(id_col), "words", "log_likelihood", mean.alias("per_word"))


def pseudo_likelihood(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shape: Shape = Shape(), **training) -> DataFrame:
    """Train on all documents, then score them; see :func:`score_texts` for the result."""
    texts = docs.select(F.xxhash64(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    return score_texts(docs, *train_network(texts, shape, **training), shape, id_col, text_col)
