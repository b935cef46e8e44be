"""Language of whole texts by hierarchical discrimination.

Unrelated languages are easy to tell apart and related ones are not, so the question is
asked in two steps (Goutte, Leger and Carpuat, "The NRC System for Discriminating Similar
Languages", 2014): linear support vector machines first choose the language family, then
one machine for every pair of its languages casts a vote within it.

Features are the frequencies of hashed byte triples of the lower-cased text.  The machines
learn from a bounded number of labelled texts per language, in one task; all texts are then
scored where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialstream.llm.word_hashes import LOWER, TextBlock, text_blocks

# ISO 639-1 codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNDETERMINED = "und"
FEATURES = 4096
ROWS_AT_ONCE = 1024


def text_features(block: TextBlock) -> np.ndarray:
    """One row of unit length per text: square roots of the frequencies of hashed byte triples."""
    data = LOWER[block.data].astype(np.uint32)
    code = np.zeros(len(data), np.uint32)
    code[2:] = (data[:-2] * np.uint32(0x9E3779B1)) ^ (data[1:-1] * np.uint32(0x85EBCA77)) ^ (data[2:] * np.uint32(0xC2B2AE3D))
    code = (code * np.uint32(0x27D4EB2F)) >> np.uint32(20)
    counts = np.zeros((block.rows, FEATURES), np.float32)
    for row, (a, b) in enumerate(zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist())):
        if b - a > 2:
            counts[row] = np.bincount(code[a + 2 : b], minlength=FEATURES)
            counts[row] /= b - a - 2
    return np.sqrt(counts)


def _fit(features: np.ndarray, target: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by accelerated gradient descent.

    ``target`` is +1 or -1; both classes weigh the same.  The last weight is the bias.
    """
    x = np.hstack([features, np.ones((len(features), 1), np.float32)])
    share = np.where(target > 0, 0.5 / max((target > 0).sum(), 1), 0.5 / max((target < 0).sum(), 1)).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(1 - target * (x @ ahead), 0)
        new = ahead - 0.24 * (penalty * ahead - 2 * x.T @ (share * target * slack))
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights


def train(features: np.ndarray, languages: np.ndarray, families: Mapping[str, str]) -> dict[str, np.ndarray]:
    """Weights of every machine by name: ``family`` or ``language/language``."""
    names = sorted(set(languages))
    family = np.array([families.get(x, x) for x in languages])
    machines = {}
    groups = sorted(set(family))
    for group in groups if len(groups) > 1 else []:
        machines[group] = _fit(features, np.where(family == group, 1.0, -1.0).astype(np.float32))
    for a, b in combinations(names, 2):
        if families.get(a, a) == families.get(b, b):
            own = (languages == a) | (languages == b)
            machines[f"{a}/{b}"] = _fit(features[own], np.where(languages[own] == a, 1.0, -1.0).astype(np.float32))
    return machines


class Discriminator:
    """Applies the machines: the family with the largest margin, then the votes within it."""

    def __init__(self, names: list[str], machines: Mapping[str, np.ndarray], families: Mapping[str, str]):
        self.names, self.groups = names, {}
        for name in names:
            self.groups.setdefault(families.get(name, name), []).append(name)
        self.machines = list(machines)
        self.weights = np.stack([machines[m] for m in self.machines], axis=1) if machines else np.zeros((FEATURES + 1, 0), np.float32)

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score (0 to 1) of every row."""
        margins = dict(zip(self.machines, (features @ self.weights[:-1] + self.weights[-1]).T))
        sure = lambda margin: 1 / (1 + np.exp(-4 * np.clip(margin, -20, 20)))
        groups = list(self.groups)
        certain = np.stack([sure(margins[g]) if g in margins else np.ones(len(features)) for g in groups], axis=1)
        family = certain.argmax(axis=1)
        language, score = np.empty(len(features), object), certain.max(axis=1)
        for i, group in enumerate(groups):
            rows, members = np.flatnonzero(family == i), self.groups[group]
            votes, trust = np.zeros((len(rows), len(members))), np.zeros((len(rows), len(members)))
            for a, b in combinations(range(len(members)), 2):
                first = sure(margins[f"{members[a]}/{members[b]}"][rows])
                votes[:, a] += first >= 0.5
                votes[:, b] += first < 0.5
                trust[:, a] += first
                trust[:, b] += 1 - first
            pairs = max(len(members) - 1, 1)
            best = (votes + trust / (pairs + 1)).argmax(axis=1)
            language[rows] = np.array(members, object)[best]
            if len(members) > 1:
                score[rows] *= trust[np.arange(len(rows)), best] / pairs
        return language, score


def _train_task(families: Mapping[str, str]):
    def task(table: pa.Table) -> pa.Table:
        features = np.concatenate([text_features(b) for b in text_blocks(table["text"])])
        machines = train(features, np.array(table["lang"].to_pylist(), object), families)
        return pa.table({"name": pa.array(list(machines), pa.string()), "weights": pa.array([m.tobytes() for m in machines.values()], pa.binary())})

    return task


def learn_languages(labelled: DataFrame, per_language: int = 1000, families: Mapping[str, tuple] = FAMILIES) -> Discriminator:
    """Learn from ``id, text, lang`` rows; null languages and texts are left out.

    Each language gives the ``per_language`` texts whose ids have the smallest hashes, so
    the sample is bounded, also where rows share an id or have none, and does not depend on their order.
    """
    family_of = {name: family for family, names in families.items() for name in names}
    place = F.xxhash64("id")
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text", place.alias("place"), F.shiftright(place, 44).alias("part"))
    # Rows are counted per part of the hash range first, so only the first parts' rows are put in order.
    counts = labelled.groupBy("lang", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("lang").orderBy("part")) - F.col("n")
    last = counts.withColumn("before", before).where(F.col("before") < per_language).groupBy("lang").agg(F.max("part").alias("last"))
    last = {r["lang"]: r["last"] for r in last.sort("lang").collect()}
    names = list(last)
    limit = F.element_at(F.create_map(*(F.lit(x) for pair in last.items() for x in pair)), F.col("lang")) if last else F.lit(None)
    by_hash = Window.partitionBy("lang").orderBy("place", F.xxhash64("text"))
    sample = labelled.where(F.col("part") <= limit).withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= per_language)
    machines = {}
    if len(names) > 1:
        rows = sample.select("lang", "text", F.lit(0).alias("task")).groupBy("task").applyInArrow(_train_task(family_of), "name string, weights binary").collect()
        machines = {r["name"]: np.frombuffer(r["weights"], np.float32) for r in rows}
    return Discriminator(names, machines, family_of)


def predict_languages(docs: DataFrame, model: Discriminator, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text: ``id_col, lang_pred, score``.

    ``score`` is between 0 and 1.  A text that is null or has no letter, and any text if
    nothing was learned, is ``und`` with score 0.  Every row gets its own result; other
    columns are ignored; an empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(2).to_numpy(zero_copy_only=False) & bool(model.names)
            languages, scores = np.full(batch.num_rows, UNDETERMINED, object), np.zeros(batch.num_rows)
            for block in text_blocks(batch.column(1)) if model.names else ():
                rows = slice(block.first_row, block.first_row + block.rows)
                language, score = model.predict(text_features(block))
                languages[rows] = np.where(known[rows], language, UNDETERMINED)
                scores[rows] = np.where(known[rows], score, 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores)], [id_col, "lang_pred", "score"])

    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return rows.mapInArrow(predict, f"`{id_col}` {kind}, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, model: Discriminator, text_col: str = "text", least_score: float = 0.5, sure_chars: int = 100) -> DataFrame:
    """The rows whose text is in a learned language, with all their columns.

    A text without a letter goes.  So does one of at least ``sure_chars`` characters whose score is
    below ``least_score``, as for languages that were not learned; a shorter text says too little to
    be turned away.  If nothing was learned, every text with a letter stays.  Each row is judged
    by itself, whatever its id.
    """
    lettered = docs.where(F.col(f"`{text_col}`").rlike(r"\p{L}"))
    if not model.names:
        return lettered

    def known(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores = [model.predict(text_features(block))[1] for block in text_blocks(batch, most_rows=ROWS_AT_ONCE)]
            yield pa.array(np.concatenate([np.empty(0), *scores]) >= least_score)

    short = F.char_length(f"`{text_col}`") < sure_chars
    return lettered.where(short | F.arrow_udf(known, "boolean")(F.col(f"`{text_col}`")))
