"""Quality of whole texts by a vote of their nearest labelled neighbours in latent-semantic space.

The terms of a text are hashed byte triples of its letter shapes (case, digits and punctuation
matter, the letters do not), its hashed words, and the share of words that repeat the word
before.  A truncated singular value decomposition of the weighted terms of the labelled texts
(Deerwester et al., "Indexing by latent semantic analysis", 1990) gives the space.  The
labelled vectors are broadcast, every text is compared with all of them by exact cosine in
blocks, and the nearest ones vote for their label with a power of their similarity.

Term weights, space and labels come from a bounded number of labelled texts (``most_labels``),
so model and broadcast have a fixed size; every text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialstream.llm.word_hashes import TextBlock, text_blocks, word_hashes

SHAPES, WORDS = 1024, 1023
TERMS = SHAPES + WORDS + 1
WORD_WEIGHT, REPEAT_WEIGHT = 0.3, 3.0
ROWS_AT_ONCE = 512

_SHAPE = np.arange(256, dtype=np.uint32)
_SHAPE[ord("a") : ord("z") + 1] = _SHAPE[128:] = ord("a")
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")


def text_terms(block: TextBlock) -> np.ndarray:
    """One row per text: square roots of the frequencies of its terms."""
    shape = _SHAPE[block.data]
    code = np.zeros(len(shape), np.uint32)
    code[2:] = (shape[:-2] * np.uint32(0x9E3779B1)) ^ (shape[1:-1] * np.uint32(0x85EBCA77)) ^ (shape[2:] * np.uint32(0xC2B2AE3D))
    code = (code * np.uint32(0x27D4EB2F)) >> np.uint32(22)
    words, first = word_hashes(block)
    place = (words % np.uint64(WORDS)).astype(np.int64)
    terms = np.zeros((block.rows, TERMS), np.float32)
    for row, (a, b, i, j) in enumerate(zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist(), first[:-1].tolist(), first[1:].tolist())):
        if b - a > 2:
            terms[row, :SHAPES] = np.bincount(code[a + 2 : b], minlength=SHAPES) / (b - a - 2)
        if j > i:
            terms[row, SHAPES:-1] = np.bincount(place[i:j], minlength=WORDS) / (j - i)
            terms[row, -1] = np.count_nonzero(words[i + 1 : j] == words[i : j - 1]) / (j - i)
    return np.sqrt(terms)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class LabelledSpace:
    """Labelled vectors of unit length, their labels (0 or 1), and the map from terms into the space."""

    vectors: np.ndarray
    labels: np.ndarray
    basis: np.ndarray
    neighbours: int
    power: float

    @classmethod
    def fit(cls, terms: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int, power: float) -> LabelledSpace:
        weights = np.log1p(1 / ((terms > 0).mean(axis=0) + 1e-3)).astype(np.float32) if len(terms) else np.ones(TERMS, np.float32)
        weights[SHAPES:-1] *= WORD_WEIGHT
        weights[-1] *= REPEAT_WEIGHT
        weighted = _unit(terms * weights)
        directions = np.linalg.eigh(weighted.T @ weighted)[1][:, -dimensions:]
        basis = weights[:, None] * directions
        return cls(_unit(terms @ basis), labels.astype(np.float32), basis.astype(np.float32), neighbours, power)

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Weighted share of label 1 among the nearest labelled vectors; texts without terms get the overall share."""
        usual = float(self.labels.mean()) if len(self.labels) else 0.5
        scores = np.full(len(terms), usual)
        nearest = min(self.neighbours, len(self.labels))
        for start in range(0, len(terms) if nearest else 0, ROWS_AT_ONCE):
            cosine = _unit(terms[start : start + ROWS_AT_ONCE] @ self.basis) @ self.vectors.T
            least = np.partition(cosine, -nearest, axis=1)[:, -nearest, None]
            votes = np.where(cosine >= least, np.maximum(cosine, 0) ** self.power, 0)
            total = votes.sum(axis=1)
            voted = total > 1e-9
            scores[start : start + ROWS_AT_ONCE][voted] = (votes @ self.labels)[voted] / total[voted]
        return np.clip(scores, 0, 1)


def _terms_of(column: pa.Array) -> np.ndarray:
    return np.concatenate([np.empty((0, TERMS), np.float32), *(text_terms(b) for b in text_blocks(column))])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [row.tobytes() for row in _terms_of(batch.column(2))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(terms, pa.binary())], ["place", "label", "terms"])


def learn_quality(
    labelled: DataFrame, most_labels: int = 4096, dimensions: int = 64, neighbours: int = 20, power: float = 8.0
) -> LabelledSpace:
    """Learn from ``id, text, label`` rows with labels 0 and 1.

    At most ``most_labels`` rows are used, those whose ids have the smallest hashes, so the
    sample does not depend on the order of the rows.  Null labels are left out; a null text is
    an empty one.
    """
    known = labelled.where("label is not null").select("id", "text", F.col("label").cast("int").alias("label"), F.xxhash64("id").alias("place"))
    # A limit on the hash leaves about the right number of rows; only these are measured and ranked.
    share = min(1.25 * most_labels / max(known.count(), 1), 1.0)
    near = known.where(F.col("place") <= int(-(2**63) + share * (2**64 - 2048))).select("place", "label", "text")
    sample = near.mapInArrow(_measure, "place bigint, label int, terms binary").orderBy("place", "label", "terms").limit(most_labels)

    def fit(table: pa.Table) -> pa.Table:
        terms = np.frombuffer(b"".join(table["terms"].to_pylist()), np.float32).reshape(-1, TERMS)
        space = LabelledSpace.fit(terms, table["label"].to_numpy(), dimensions, neighbours, power)
        return pa.table({"vectors": [space.vectors.tobytes()], "labels": [space.labels.tobytes()], "basis": [space.basis.tobytes()]})

    fitted = sample.withColumn("task", F.lit(0)).groupBy("task").applyInArrow(fit, "vectors binary, labels binary, basis binary").collect()
    if not fitted:
        return LabelledSpace(np.empty((0, dimensions), np.float32), np.empty(0, np.float32), np.zeros((TERMS, dimensions), np.float32), neighbours, power)
    vectors, labels, basis = (np.frombuffer(x, np.float32) for x in fitted[0])
    return LabelledSpace(vectors.reshape(len(labels), -1), labels, basis.reshape(TERMS, -1), neighbours, power)


def score_quality(docs: DataFrame, space: LabelledSpace, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score of every whole text: ``id_col, score`` from 0 to 1, higher where label 1 is likelier.

    A text that is null or empty gets the share of label 1 among the labelled texts, and every
    text 0.5 if nothing was learned.  Each row gets its own result; other columns are ignored; an
    empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(space)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.concatenate([np.empty(0), *(shared.value.score(text_terms(b)) for b in text_blocks(batch.column(1)))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], [id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("string")).mapInArrow(score, f"`{id_col}` {kind}, score double")
