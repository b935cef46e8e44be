"""A Merkle manifest of a document table, and the check of received documents against it.

Every document is a leaf of its source's tree, leaves in id order; runs of ``fanout`` nodes
are hashed into one until a single node, the subroot, is left, and the subroots, in the order of
their sources, are reduced to the root in the same way.  A document with the hashes beside its
way up proves that it belongs to the root.

Leaves are never sorted.  The ids of each source form bitmaps of 64 ids a word, merged by a
bitwise or, and a directory holds how many ids come before each word.  A leaf's place is that
number plus the bits set below its own, so a source that holds most of all documents is spread
over all tasks.  Nodes meet in arrays keyed by tree and run, one array place per slot.

An id names one document of its source.  Rows that repeat it with the same content are one leaf.
Where contents differ, the manifest holds the smallest leaf and the other rows are not verified.
A null id ranks before all others, a null source too.  Columns that are not fields are ignored.
An empty table has an empty manifest.  Sources are numbered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialstream.session import cut_lineage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SMALLEST_ID = -(1 << 63)
BLOCK_BITS = 12


@dataclass
class Manifest:
    """``index`` finds a document's place; ``runs`` holds the leaves with their way to the root."""

    index: DataFrame
    runs: DataFrame
    fanout: int
    id_col: str
    group_col: str
    fields: tuple[str, ...]


def leaf_hash(fields: Sequence[str]) -> Column:
    """SHA-256 of the fields, each written as its length in bytes and its value, or ``-`` for null."""
    texts = [F.col(f"`{name}`").cast("string") for name in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _leaves(docs: DataFrame, id_col: str, group_col: str, fields: Sequence[str]) -> DataFrame:
    """``id, tree, word, bit, leaf``: bit 0 to 63 of a word; ``tree`` sorts as the source does, null first."""
    key = F.coalesce(F.col(f"`{id_col}`").cast("bigint"), F.lit(SMALLEST_ID))
    return docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group_col}`").cast("string")), F.lit("")).alias("tree"),
        F.shiftright(key, 6).alias("word"),
        key.bitwiseAND(F.lit(63)).cast("int").alias("bit"),
        leaf_hash(fields).alias("leaf"),
    )


def _with_starts(counts: DataFrame, block_bits: int) -> DataFrame:
    """Add ``start``, the sum of ``n`` over the smaller words of a tree, to ``tree, word, n`` rows.

    Neighbouring words are added up in blocks, and the blocks in the same way, so no window
    grows with the table.
    """
    counts = cut_lineage(counts)
    earlier = lambda *keys: F.coalesce(F.sum("n").over(Window.partitionBy(*keys).orderBy("word").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    if (counts.groupBy("tree").count().agg(F.max("count")).first()[0] or 0) <= 1 << block_bits:
        return counts.withColumn("start", earlier("tree"))
    counts = counts.withColumn("block", F.shiftright("word", block_bits))
    blocks = _with_starts(counts.groupBy("tree", F.col("block").alias("word")).agg(F.sum("n").alias("n")), block_bits)
    blocks = blocks.select("tree", F.col("word").alias("block"), F.col("start").alias("before"))
    return counts.withColumn("within", earlier("tree", "block")).join(blocks, ["tree", "block"]).select(
        "tree", "word", "n", (F.col("before") + F.col("within")).alias("start")
    )


def rank_index(leaves: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Bitmaps of the ids of every tree with their directory: ``tree, word, bits, start``."""
    bitmaps = cut_lineage(leaves.groupBy("tree", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))
    starts = _with_starts(bitmaps.select("tree", "word", F.bit_count("bits").cast("bigint").alias("n")), block_bits)
    return cut_lineage(bitmaps.join(starts, ["tree", "word"]).select("tree", "word", "bits", "start"))


def _placed(leaves: DataFrame, index: DataFrame) -> DataFrame:
    """``id, tree, leaf`` with the leaf's place ``at``, null if the index lacks its id."""
    below = F.expr("bit_count(bits & ~shiftleft(-1L, bit))")
    place = F.when(F.expr("getbit(bits, bit) = 1"), F.col("start") + below)
    return leaves.join(index, ["tree", "word"], "left").select("id", "tree", "leaf", place.alias("at"))


def _runs(nodes: DataFrame, fanout: int) -> DataFrame:
    """Arrays of neighbouring nodes and the node above each: ``tree, run, nodes, alone, node``.

    ``nodes`` has ``tree, at, node``.  A node that is alone in its tree is its own parent.
    """
    slots = F.array(*(F.min(F.when(F.col("at") % fanout == slot, F.col("node"))) for slot in range(fanout)))
    runs = nodes.groupBy("tree", F.expr(f"at div {fanout}").alias("run")).agg(F.array_compact(slots).alias("nodes"))
    alone = (F.col("run") == 0) & (F.size("nodes") == 1)
    node = F.when(alone, F.col("nodes")[0]).otherwise(F.sha2(F.array_join("nodes", ""), 256))
    return cut_lineage(runs.select("tree", "run", "nodes", alone.alias("alone"), node.alias("node")))


def _levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """Runs of every level, from the given nodes up to one node for each tree."""
    levels = [_runs(nodes, fanout)]
    while (levels[-1].agg(F.max("run")).first()[0] or 0) > 0:
        levels.append(_runs(levels[-1].select("tree", F.col("run").alias("at"), "node"), fanout))
    return levels


def _path_from(slot: Column) -> Column:
    """Path of the node in a slot: the hashes before and after it in its run, then the run's path."""
    before = F.array_join(F.slice("nodes", F.lit(1), slot), "")
    after = F.array_join(F.slice("nodes", slot + 2, F.size("nodes")), "")
    return F.when(F.col("alone"), F.col("path")).otherwise(F.concat(F.array(F.struct(before.alias("before"), after.alias("after"))), F.col("path")))


def _with_paths(levels: list[DataFrame], top: DataFrame, fanout: int) -> DataFrame:
    """The lowest runs with the ``path`` from the node above each to the root.

    ``top`` has ``tree`` and further columns, the path of the tree's last node among them.
    """
    kept = [c for c in top.columns if c not in ("tree", "path")]
    runs = levels[-1].join(top, "tree")
    for lower in reversed(levels[:-1]):
        slots = runs.withColumn("slot", F.explode(F.sequence(F.lit(0), F.size("nodes") - 1)))
        members = slots.select("tree", (F.col("run") * fanout + F.col("slot")).alias("run"), *kept, _path_from(F.col("slot")).alias("path"))
        runs = lower.join(members, ["tree", "run"])
    return runs


def build_manifest(
    docs: DataFrame, id_col: str = "doc_id", group_col: str = "source", fields: Sequence[str] = FIELDS, fanout: int = 16, block_bits: int = BLOCK_BITS
) -> Manifest:
    """The manifest of all documents.

    ``runs`` has one row per lowest run: ``tree, run, nodes`` (the leaves), ``alone``, ``node``,
    ``subroot``, ``root`` and ``path``, the hashes before and after each node on the way up.
    """
    leaves = cut_lineage(_leaves(docs, id_col, group_col, fields))
    index = rank_index(leaves, block_bits)
    levels = _levels(_placed(leaves, index).select("tree", "at", F.col("leaf").alias("node")), fanout)

    number = F.row_number().over(Window.orderBy("name")) - 1
    subroots = cut_lineage(levels[-1].select(F.col("tree").alias("name"), F.col("node").alias("subroot")).withColumn("at", number))
    over = _levels(subroots.select(F.lit("").alias("tree"), "at", F.col("subroot").alias("node")), fanout)
    no_path = F.expr("cast(array() as array<struct<before: string, after: string>>)")
    above = _with_paths(over, over[-1].select("tree", F.col("node").alias("root"), no_path.alias("path")), fanout)
    above = above.select((F.col("run") * fanout).alias("first"), "root", "alone", "path", F.posexplode("nodes").alias("slot", "subroot"), "nodes")
    above = above.select((F.col("first") + F.col("slot")).alias("at"), "root", _path_from(F.col("slot")).alias("path"))
    top = cut_lineage(subroots.join(above, "at").select(F.col("name").alias("tree"), "subroot", "root", "path"))
    return Manifest(index, cut_lineage(_with_paths(levels, top, fanout)), fanout, id_col, group_col, tuple(fields))


def verify_documents(manifest: Manifest, received: DataFrame) -> DataFrame:
    """Fold every received document up to the root: one row per row of ``received``.

    Returns the id, the ``leaf``, ``subroot`` and ``root`` that the manifest holds for it, the
    ``proof`` (all hashes beside its way up, in order), ``folded_root`` (the root that the received
    content gives) and ``verified``.  A document that the manifest lacks is not verified and has
    nulls in the other columns.
    """
    leaves = _leaves(received, manifest.id_col, manifest.group_col, manifest.fields)
    placed = _placed(leaves, manifest.index).select("id", "tree", "leaf", F.expr(f"at div {manifest.fanout}").alias("run"), (F.col("at") % manifest.fanout).cast("int").alias("slot"))
    found = placed.withColumnRenamed("leaf", "received").join(manifest.runs, ["tree", "run"], "left")
    found = found.withColumn("path", _path_from(F.col("slot")))
    folded = F.aggregate("path", F.col("received"), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
    return found.select(
        F.col("id").alias(manifest.id_col), F.get("nodes", F.col("slot")).alias("leaf"), "subroot", "root",
        F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "").alias("proof"), folded.alias("folded_root"),
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
