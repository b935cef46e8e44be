"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

A table key of the usual banding needs its own minhashes.  Here two small
collections of sub-bands are computed, and every pair (one sub-band of each)
forms a table key, so ``sub_bands ** 2`` tables cost ``2 * sub_bands`` bands of
minhashes: about the square root of the hashing work (Dahlgaard, Knudsen and
Thorup, "Fast Similarity Sketching", 2017; Christiani, "Fast Locality-Sensitive
Hashing Frameworks for Approximate Near Neighbor Search", 2019).

Steps, each a Spark job over all documents:

1. Every text becomes its set of shingle hashes, a fingerprint of that set and
   the sub-bands.  Documents with equal sets are copies; one stands for them.
2. Documents that meet in a table are candidates of the smallest document of
   that table entry.  Candidates are linked only if their full sets confirm it.
3. Candidates that are still apart although a chain of table entries connects
   them are compared with each other, block by block, so that no link is lost to
   the choice of the smallest one.  A block pair returns at most one link for each
   document, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialstream.llm.word_hashes import mix, text_blocks, word_hashes
from socialstream.operators.components import connected_components
from socialstream.session import cut_lineage

SUB_BANDS = 8
ROWS_PER_SUB_BAND = 3
BLOCK_SETS = 512
SHINGLES_AT_ONCE = 4096


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text, in row order.

    A text with fewer than ``words`` words has its whole word sequence as the one
    shingle; a text without words, or a null, has none.
    """
    for block in text_blocks(column):
        hashes, first = word_hashes(block)
        shingles = hashes
        for i in range(1, words):
            shingles = shingles[:-1] * np.uint64(0x2545F4914F6CDD1D) + hashes[i:]
        shingles = mix(shingles)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= words:
                yield np.unique(shingles[a : b - words + 1])
            elif b > a:
                whole = hashes[a : a + 1]
                for i in range(a + 1, b):
                    whole = whole * np.uint64(0x2545F4914F6CDD1D) + hashes[i : i + 1]
                yield mix(whole + np.uint64(b - a))
            else:
                yield hashes[:0]


def _sketcher(words: int, sub_bands: int, rows: int):
    multipliers = np.random.default_rng(20).integers(0, 2**63, (2 * sub_bands * rows, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            sizes, prints = np.zeros(n, np.int64), np.zeros((2, n), np.uint64)
            bands = np.zeros((n, 2 * sub_bands), np.uint64)
            for i, own in enumerate(shingle_sets(batch.column(1), words)):
                sizes[i] = len(own)
                if len(own):
                    prints[0, i], prints[1, i] = own.sum(), np.bitwise_xor.reduce(mix(own))
                    least = (own * multipliers).min(axis=1).reshape(2 * sub_bands, rows)
                    for r in range(rows):
                        bands[i] = mix(bands[i] * np.uint64(5) + least[:, r])
            offsets = pa.array(np.arange(0, n * 2 * sub_bands + 1, 2 * sub_bands, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), *(pa.array(p.view(np.int64)) for p in prints),
                 pa.ListArray.from_arrays(offsets, pa.array(bands.view(np.int64).ravel()))],
                ["id", "n_shingles", "print_1", "print_2", "bands"],
            )

    return sketch


def _set_writer(words: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([own.tobytes() for own in shingle_sets(batch.column(1), words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["id", "shingles"])

    return write


def similar(overlap: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether intersection over union reaches ``percent``, in whole numbers."""
    return 100 * overlap >= percent * (size_a + size_b - overlap)


def _confirm_pairs(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (a, b) in enumerate(zip(batch.column(2), batch.column(3))):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                keep[i] = similar(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), percent)
            yield batch.select([0, 1]).filter(pa.array(keep))

    return confirm


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of every set of ``left`` with every set of ``right``.

    Only shingles found on both sides count; they are taken a few thousand at a
    time as columns of two 0/1 matrices, whose product adds up the overlaps.
    """
    flat = [np.concatenate(side) if side else np.empty(0, np.uint64) for side in (left, right)]
    rows = [np.repeat(np.arange(len(side)), [len(s) for s in side]) for side in (left, right)]
    shared = np.intersect1d(*flat)
    total = np.zeros((len(left), len(right)), np.float32)
    at = []
    for i in range(2):
        column = np.searchsorted(shared, flat[i])
        column[column == len(shared)] = 0
        found = shared[column] == flat[i] if len(shared) else np.zeros(len(flat[i]), bool)
        order = np.argsort(column[found], kind="stable")
        at.append((rows[i][found][order], column[found][order]))
    for start in range(0, len(shared), SHINGLES_AT_ONCE):
        parts = []
        for (row, column), side in zip(at, (left, right)):
            a, b = np.searchsorted(column, [start, start + SHINGLES_AT_ONCE])
            part = np.zeros((len(side), SHINGLES_AT_ONCE), np.float32)
            part[row[a:b], column[a:b] - start] = 1
            parts.append(part)
        total += parts[0] @ parts[1].T
    return total.astype(np.int64)


def _link_blocks(percent: int):
    """Links between two blocks of a candidate group: enough to connect what is similar."""

    def link(table: pa.Table) -> pa.Table:
        ids, labels = table["id"].to_numpy(), table["component"].to_numpy()
        second = table["second"].to_numpy(zero_copy_only=False)
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
        a, b = np.flatnonzero(~second), np.flatnonzero(second)
        if not len(b):  # a block with itself
            b = a
        sizes = np.array([len(s) for s in sets])
        linked = similar(overlaps([sets[i] for i in a], [sets[i] for i in b]), sizes[a][:, None], sizes[b][None, :], percent)
        linked &= labels[a][:, None] != labels[b][None, :]
        root = {int(x): int(x) for x in labels}

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        links = []
        for i, j in zip(*np.nonzero(linked)):
            x, y = find(int(labels[a[i]])), find(int(labels[b[j]]))
            if x != y:
                root[max(x, y)] = min(x, y)
                links.append((int(ids[a[i]]), int(ids[b[j]])))
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return link


def _blocked(members: DataFrame, block_sets: int) -> DataFrame:
    """Deal every candidate group into blocks and copy each block to all its block pairs."""
    sizes = cut_lineage(members.groupBy("group").agg(F.ceil(F.count("*") / block_sets).cast("int").alias("blocks")))
    dealt = members.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("first"), F.greatest("block", other).alias("last"), (F.col("block") > other).alias("second")),
    )
    return dealt.select("group", "id", "component", "shingles", F.inline(pairs))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
    sub_bands: int = SUB_BANDS,
    rows: int = ROWS_PER_SUB_BAND,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Near-duplicate component of every document: ``id, n_shingles, component_id, kept``.

    Texts are compared as sets of shingles of ``words`` lower-cased words; two are
    linked when their intersection is at least ``percent`` of their union.
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks the
    document that bears it.  With the default sub-bands a pair at exactly 80 % meets in
    a table with probability 0.99, and more similar pairs nearly always.

    A null text, or one without words, has no shingles and links with nothing.  A text
    shorter than a shingle is one shingle.  Every input row gives one result row.  Ids are
    expected to be unique: a row that repeats an id and its text gets the same result, one
    that repeats the id with another text gets the component of its own text.  Other
    columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = cut_lineage(texts.mapInArrow(
        _sketcher(words, sub_bands, rows), "id bigint, n_shingles bigint, print_1 bigint, print_2 bigint, bands array<bigint>"
    ))
    prints = ["n_shingles", "print_1", "print_2"]
    full = sketches.where("n_shingles > 0")
    originals = cut_lineage(full.groupBy(*prints).agg(F.min("id").alias("original"), F.min_by("bands", "id").alias("bands")))

    tables = originals.select(F.col("original").alias("id"), F.explode(F.flatten(F.transform(
        F.slice("bands", 1, sub_bands),
        lambda a: F.transform(F.slice("bands", sub_bands + 1, sub_bands), lambda b: F.xxhash64(a, b)),
    ))).alias("key"))
    entries = cut_lineage(tables.groupBy("key").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last").drop("last"))
    candidates = cut_lineage(tables.join(entries, "key").where("id > leader").select("id", "leader").distinct())
    groups = cut_lineage(connected_components(candidates, "id", "leader").select(F.col("vertex").alias("id"), F.col("component").alias("group")))

    needed = texts.join(groups.select("id"), "id", "left_semi")
    sets = cut_lineage(needed.mapInArrow(_set_writer(words), "id bigint, shingles binary").distinct())
    pairs = candidates.join(sets, "id").join(sets.select(F.col("id").alias("leader"), F.col("shingles").alias("leader_shingles")), "leader")
    links = cut_lineage(pairs.select("id", "leader", "shingles", "leader_shingles").mapInArrow(_confirm_pairs(percent), "id bigint, leader bigint"))

    found = connected_components(links, "id", "leader")
    members = cut_lineage(groups.join(found, F.col("id") == F.col("vertex"), "left").select("id", "group", F.coalesce("component", "id").alias("component")))
    apart = cut_lineage(members.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("group"))
    rest = _blocked(members.join(apart, "group").join(sets, "id"), block_sets)
    more = rest.groupBy("group", "first", "last").applyInArrow(_link_blocks(percent), "a bigint, b bigint")

    links = members.where("id > component").select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more)
    merged = connected_components(links, "a", "b")

    named = originals.drop("bands").join(merged, F.col("original") == F.col("vertex"), "left").select(
        *prints, F.coalesce("component", "original").alias("component_id")
    )
    return sketches.join(cut_lineage(named), prints, "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"), (F.coalesce("component_id", "id") == F.col("id")).alias("kept")
    )
