"""Fixity of web archives: find corrupt records by comparing hash trees of two replicas.

Records are hashed, and a file's tree is built over ranges of byte offsets: a leaf covers the
records that begin in one span of the file, and every node above covers ``fanout`` spans of
the level below.  Two replicas agree where their roots agree.  Where they do not, the
comparison goes down one level at a time, only below nodes that differ, and ends at single
records (Merkle, "A Digital Signature Based on a Conventional Encryption Function", 1987).

Every group that is hashed together is bounded by its span, however large a file is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialstream.session import cut_lineage

SPAN = 1 << 16
FANOUT = 16
# Spans of 64 KiB, 1 MiB, 16 MiB and 256 MiB lie below the root of a file.
LEVELS = 4


def warc_record(record_id: Column, url: Column, fetched_at: Column, payload: Column) -> Column:
    """A WARC/1.1 resource record as bytes; ``fetched_at`` is a timestamp.  Nulls become empty fields."""
    body = F.coalesce(payload.cast("binary"), F.lit(b""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x-page:"), F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nWARC-Date: "), F.coalesce(F.date_format(fetched_at, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(head.cast("binary"), body, F.lit(b"\r\n\r\n"))


def lay_out(records: DataFrame, order: str, file_col: str = "file", record_col: str = "record") -> DataFrame:
    """Add the byte ``offset`` at which each record begins in its file; a file is laid out in one task."""
    before = Window.partitionBy(file_col).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("offset", F.coalesce(F.sum(F.octet_length(record_col)).over(before), F.lit(0)))


def _digest(children: Column) -> Column:
    """One hash over the positions and hashes of a node's children, in order."""
    return F.sha2(F.array_join(F.transform(F.array_sort(children), lambda c: F.concat_ws(":", c["at"], c["hash"])), ","), 256)


def hash_tree(records: DataFrame, span: int = SPAN, fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """All nodes of the trees of a replica: ``file, level, position, hash``.

    Level 0 has the records at their offsets, level 1 the spans, and level ``levels + 1`` the
    root of each file.  A null record hashes like no bytes at all; repeated rows are hashed
    as often as they occur.
    """
    leaves = cut_lineage(records.where("offset is not null").select(
        F.coalesce("file", F.lit("")).alias("file"), F.lit(0).alias("level"), F.col("offset").cast("bigint").alias("position"),
        F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash"),
    ))
    tree = below = leaves
    for level in range(1, levels + 2):
        width = span if level == 1 else fanout
        position = F.floor(F.col("position") / width) if level <= levels else F.lit(0).cast("bigint")
        below = cut_lineage(below.groupBy("file", position.alias("_position")).agg(
            _digest(F.collect_list(F.struct(F.col("position").alias("at"), "hash"))).alias("hash")
        ).select("file", F.lit(level).alias("level"), F.col("_position").alias("position"), "hash"))
        tree = tree.unionByName(below)
    return tree


def _differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Positions whose hashes are not the same on both sides."""
    sides = []
    for nodes, name in ((ours, "ours"), (theirs, "theirs")):
        sides.append(nodes.groupBy("file", "position").agg(F.array_join(F.array_sort(F.collect_list("hash")), ",").alias(name)))
    return sides[0].join(sides[1], ["file", "position"], "full").where(~F.col("ours").eqNullSafe(F.col("theirs")))


def compare_replicas(ours: DataFrame, theirs: DataFrame, span: int = SPAN, fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """Records that differ between two replicas: ``file, offset, state, our_hash, their_hash``.

    Both sides have ``file, offset, record`` rows.  ``state`` is ``changed``, ``missing`` (only
    they have it) or ``extra`` (only we have it).  Rows without an offset are left out, and a null file
    name is the empty one.  Records that repeat an offset are compared together.  Equal
    replicas, also empty ones, give an empty result.  Other columns are ignored.
    """
    trees = [hash_tree(side.select("file", "offset", "record"), span, fanout, levels) for side in (ours, theirs)]
    differing = cut_lineage(_differing(*(t.where(F.col("level") == levels + 1) for t in trees)).select("file", "position"))
    for level in range(levels, -1, -1):
        width = span if level == 0 else fanout
        parent = F.floor(F.col("position") / width) if level < levels else F.lit(0).cast("bigint")
        parents = differing.select("file", F.col("position").alias("_parent"))
        below = [
            t.where(F.col("level") == level).withColumn("_parent", parent).join(parents, ["file", "_parent"], "left_semi") for t in trees
        ]
        differing = cut_lineage(_differing(*below))
    state = F.when(F.col("ours").isNull(), "missing").when(F.col("theirs").isNull(), "extra").otherwise("changed")
    return differing.select("file", F.col("position").alias("offset"), state.alias("state"), F.col("ours").alias("our_hash"), F.col("theirs").alias("their_hash"))
