"""Quality votes: held-out accuracy on texts made up here, and the vote against a plain version."""

import random

import numpy as np
import pytest

from socialstream.llm.quality_votes import TERMS, LabelledSpace, learn_quality, score_quality

SCHEMA = "id bigint, text string, label int, score string"


def made_up_texts(n, seed):
    """Sentences with label 1; word lists, shouting and repeated words with label 0."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = ["".join(rng.choices("aeiourstnl", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 60))]
        kind = rng.randrange(8)
        text = {0: " | ".join(words), 1: " ".join(w.upper() + "!!" for w in words), 2: " ".join(words[:1] * 40)}.get(kind, " ".join(words).capitalize() + ".")
        rows.append((i, text, int(kind > 2), "x"))
    return rows


def test_held_out_accuracy_and_odd_texts(spark):
    rows = made_up_texts(900, 1) + [(901, None, 1, "x"), (902, "", None, None), (903, "No label.", None, None), (1, "Repeated id.", 1, "x")]
    space = learn_quality(spark.createDataFrame(rows, SCHEMA).repartition(3), most_labels=600)
    assert len(space.labels) == 600
    tests = made_up_texts(400, 2) + [(900, None, None, None), (901, "", None, None), (902, "x", None, None), (903, "long text " * 50000, None, None)]
    found = score_quality(spark.createDataFrame(tests, SCHEMA).repartition(3), space, id_col="id").collect()
    scores = {r["id"]: r["score"] for r in found}
    assert len(found) == 404 and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.7) == (label == 1) for i, _, label, _ in tests[:400]]
    assert np.mean(right) > 0.97
    assert scores[900] == scores[901] == pytest.approx(space.labels.mean())


def test_vote_equals_plain_version():
    rng = np.random.default_rng(0)
    terms, labels = rng.random((80, TERMS), np.float32), rng.integers(0, 2, 80)
    space = LabelledSpace.fit(terms, labels, dimensions=8, neighbours=5, power=2.0)
    texts = rng.random((30, TERMS), np.float32)
    for text, score in zip(texts, space.score(texts)):
        at = text @ space.basis
        near = sorted(((float(at @ v / np.linalg.norm(at) / np.linalg.norm(v)), y) for v, y in zip(space.vectors, labels)), reverse=True)[:5]
        assert score == pytest.approx(sum(max(c, 0) ** 2 * y for c, y in near) / sum(max(c, 0) ** 2 for c, y in near), abs=1e-4)


def test_nothing_learned_and_no_texts(spark):
    none = spark.createDataFrame([], SCHEMA)
    space = learn_quality(none)
    assert [r["score"] for r in score_quality(spark.createDataFrame([(1, "text", None, None)], SCHEMA), space, id_col="id").collect()] == [0.5]
    assert score_quality(none, space, id_col="id").count() == 0
