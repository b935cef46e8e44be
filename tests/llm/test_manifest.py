"""Merkle manifests against a tree built by hand."""

import hashlib
import random

import pytest

from socialstream.llm.merkle_manifest import build_manifest, verify_documents

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, tree string, node int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def reduce_run(nodes, fanout):
    """Root of ordered nodes and, per node, the sibling hashes on its way up."""
    proofs, where = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(where):
            run = nodes[at // fanout * fanout : (at // fanout + 1) * fanout]
            proofs[i] += "".join(run[: at % fanout] + run[at % fanout + 1 :])
            where[i] = at // fanout
        nodes = [digest("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


def expected(rows, fanout):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: r[0])
        trees[source] = own, *reduce_run([leaf_of(r) for r in own], fanout)
    root, upper = reduce_run([trees[s][1] for s in sources], fanout)
    return {
        r[0]: (leaf_of(r), trees[s][1], root, proof + upper[i])
        for i, s in enumerate(sources) for r, proof in zip(trees[s][0], trees[s][2])
    }


def made_up_rows(n, spread):
    rng = random.Random(n)
    ids = set()
    while len(ids) < n:
        ids.add(rng.randrange(-spread, spread))
    texts = ["", None, "Ünïcode 日本", "plain Text", "x" * 30000]
    return [(i, rng.choice(["a", "a", "a", "b", "B", "é", None]), rng.choice(["en", None]), rng.choice([None, i]), rng.choice(texts), "t", 0) for i in ids]


@pytest.mark.parametrize("n, spread, fanout, block_bits", [(300, 400, 16, 12), (150, 1 << 30, 5, 5)])
def test_manifest_equals_tree_built_by_hand(spark, n, spread, fanout, block_bits):
    rows = made_up_rows(n, spread)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = verify_documents(build_manifest(docs, fanout=fanout, block_bits=block_bits), docs).collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found} == expected(rows, fanout)
    assert len(found) == n and all(r["verified"] and r["folded_root"] == r["root"] for r in found)


def test_changed_and_unknown_documents_are_not_verified(spark):
    rows = made_up_rows(60, 100)
    changed = [(*r[:4], (r[4] or "") + "!", *r[5:]) if r[0] % 3 == 0 else r for r in rows] + [(10**6, "a", None, None, "new", "t", 0)]
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
    found = {r["doc_id"]: r for r in verify_documents(manifest, spark.createDataFrame(changed, SCHEMA)).collect()}
    assert len(found) == 61
    assert all(found[r[0]]["verified"] == (r[0] % 3 != 0) for r in rows)
    assert found[10**6]["leaf"] is None and not found[10**6]["verified"]


def test_repeated_and_missing_ids(spark):
    row = (1, "a", "en", 3, "one", "t", 0)
    rows = [row, row, (2, "a", "en", 3, "two", "t", 0), (2, "a", "en", 3, "TWO", "t", 0), (None, "a", None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = verify_documents(build_manifest(docs), docs).collect()
    assert len(found) == 5
    assert sorted((r["doc_id"] or 0, r["verified"]) for r in found) == [(0, True), (1, True), (1, True), (2, False), (2, True)]
    empty = docs.limit(0)
    assert verify_documents(build_manifest(empty), empty).count() == 0
    lone = docs.where("doc_id = 1").limit(1)
    (r,) = verify_documents(build_manifest(lone), lone).collect()
    assert r["leaf"] == r["subroot"] == r["root"] == leaf_of(row) and r["proof"] == "" and r["verified"]
