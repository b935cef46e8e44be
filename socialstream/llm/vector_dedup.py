"""Near-duplicate vectors by random-hyperplane hashing, exact cosines and connected components.

The signs of a vector's products with random directions form its key in a table; vectors
at a small angle share keys in some table with high probability (Charikar, "Similarity
Estimation Techniques from Rounding Algorithms", 2002).  Vectors that meet in a table are
compared by their exact cosine.

Equal vectors are compared once.  A table entry with many vectors is cut into blocks, and
each pair of blocks is a unit of work of bounded size.  It returns a number of links for
each vector and a few links that connect what is similar, never all pairs.  A pair that
meets in several tables counts in the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialstream.operators.components import connected_components
from socialstream.session import cut_lineage

TABLES = 48
BITS = 20
BLOCK_VECTORS = 512


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _hasher(tables: int, bits: int):
    directions: dict[int, np.ndarray] = {}

    def write_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            sizes = lists.value_lengths().to_numpy()
            flat, starts = lists.flatten().to_numpy(), np.cumsum(sizes) - sizes
            units, keys = np.empty(len(sizes), object), np.zeros((len(sizes), tables), np.int32)
            for size in np.unique(sizes).tolist():
                if size not in directions:
                    directions[size] = np.random.default_rng(size).standard_normal((size, tables * bits))
                rows = np.flatnonzero(sizes == size)
                unit = unit_vectors(flat[starts[rows][:, None] + np.arange(size)])
                signs = (unit @ directions[size] > 0).reshape(len(rows), tables, bits)
                keys[rows] = signs @ (1 << np.arange(bits, dtype=np.int32))
                units[rows] = [u.tobytes() for u in unit]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(units, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, tables, dtype=np.int32)), pa.array(keys.ravel()))],
                ["id", "copies", "unit", "keys"],
            )

    return write_keys


def complete_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``keys``; a group must fit in memory."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        if not table.num_rows:
            continue
        columns = [table[k].to_numpy() for k in keys]
        changes = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        start = 0
        for end in changes.tolist():
            yield table.slice(start, end - start)
            start = end
        held = table.slice(start).combine_chunks()
    if held is not None and held.num_rows:
        yield held


def _compare(at_least: float):
    """Link counts and connecting links of every block pair of every table entry."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in complete_groups(batches, ["key", "table", "first", "last"]):
            group = group.combine_chunks()
            second = group["second"].to_numpy(zero_copy_only=False)
            sides = [np.flatnonzero(~second), np.flatnonzero(second)]
            itself = group["first"][0] == group["last"][0]
            if itself:
                sides[1] = sides[0]
            if not len(sides[0]) or not len(sides[1]):
                continue
            ids, copies, table = group["id"].to_numpy(), group["copies"].to_numpy(), group["table"][0].as_py()
            units = np.stack([np.frombuffer(u.as_buffer(), np.float64) for u in group["unit"].chunk(0)])
            keys = group["keys"].chunk(0).flatten().to_numpy().reshape(len(ids), -1)
            a, b = sides
            linked = units[a] @ units[b].T >= at_least
            for earlier in range(table):
                linked &= keys[a, earlier][:, None] != keys[b, earlier][None, :]
            if itself:
                np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            counts = [(ids[a], linked @ copies[b])] + ([] if itself else [(ids[b], copies[a] @ linked)])
            # Smallest id reachable within the block pair, for both sides in turn.
            low_a, low_b, before = ids[a].copy(), ids[b].copy(), None
            while before != (state := (int(low_a.sum()), int(low_b.sum()))):
                before = state
                low_a = np.minimum(low_a, np.where(linked, low_b[None, :], ids.max()).min(axis=1))
                low_b = np.minimum(low_b, np.where(linked, low_a[:, None], ids.max()).min(axis=0))
            found = np.concatenate([c[0] for c in counts]), np.concatenate([c[1] for c in counts])
            lowest = low_a if itself else np.concatenate([low_a, low_b])
            some = found[1] > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[0][some]), pa.array(lowest[some]), pa.array(found[1][some].astype(np.int64))], ["id", "lowest", "links"]
            )

    return compare


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    at_least: float = 0.95,
    tables: int = TABLES,
    bits: int = BITS,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Links and component of every vector: ``id, n_links, component_id, kept``.

    Two vectors are linked when their cosine is at least ``at_least``.  With the default
    tables a pair at exactly 0.95 meets in one of them with probability 0.99, and closer
    pairs nearly always.  ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the vector that bears it.

    A vector that is null, empty or zero, or holds a null, NaN or infinite component, links
    with nothing, and so do vectors of different lengths.  Every input row gives one result
    row; rows that repeat an id and a vector count as linked copies.  Other columns are
    ignored; an empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.expr("coalesce(forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x != 0), false)")
    originals = cut_lineage(
        rows.where(sound).groupBy("vector").agg(F.min("id").alias("original"), F.count("*").alias("copies"))
    )
    hashed = cut_lineage(originals.select("original", "copies", "vector").mapInArrow(
        _hasher(tables, bits), "id bigint, copies bigint, unit binary, keys array<int>"
    ))
    entries = hashed.select("id", F.posexplode("keys").alias("table", "key"))
    shared = cut_lineage(
        entries.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1")
        .select("table", "key", F.ceil(F.col("n") / block_vectors).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("first"), F.greatest("block", other).alias("last"), (F.col("block") > other).alias("second")
    ))
    dealt = (
        entries.join(shared, ["table", "key"]).withColumn("block", block).select("table", "key", "id", F.inline(pairs))
        .join(hashed, "id").repartition("table", "key", "first", "last").sortWithinPartitions("key", "table", "first", "last")
    )
    found = cut_lineage(dealt.mapInArrow(_compare(at_least), "id bigint, lowest bigint, links bigint"))

    components = connected_components(found, "id", "lowest")
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = originals.join(totals, F.col("original") == F.col("id"), "left").join(components, F.col("original") == F.col("vertex"), "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "original").alias("component_id")
    )
    return rows.join(cut_lineage(known), "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )
