"""Mix documents from sources to target weights by systematic sampling.

Every document of a source is expected to appear ``target / size`` times, where both
count words of the source.  The documents lie in a row, each as long as its expected
copies, and one random offset shifts a comb with a tooth at every whole number; a
document is copied once for each tooth on it.  Because the row is ordered by document
size, every stretch of similar sizes gets its share, and a source's words come out
within about one document of the target.

A source may hold most of all documents, so its row is not built in one task: documents
are range-partitioned in row order, the counts per partition are added up, and each
partition numbers its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialstream.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, most_copies: float) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows.

    Sources in code point order, null last, take the ``weights`` in turn and share
    ``total_share`` times all words by weight.  No target exceeds ``most_copies`` times
    its source; what that leaves over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size", weight.alias("weight"), (most_copies * F.col("source_size")).alias("most")
    )
    # Sources reach their limit in the order of limit per weight.  Those before the first
    # one that stays below it are at their limit, and the rest share what is left.
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = [F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    return (
        sources.withColumn("level", left / sharing)
        .withColumn("level", F.first(level, ignorenulls=True).over(whole))
        .select("source", "source_size", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"))
    )


def _sizes(id_col: str, text_col: str, source_col: str) -> list[Column]:
    """Columns ``id, source, size`` of a document."""
    return [
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
    ]


def mixing_plan(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    most_copies: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document: ``id_col, size, source_size, target, copies, taken``.

    ``size`` is the number of words, ``source_size`` and ``target`` belong to the
    document's source, and ``taken`` is ``copies * size``.  The result depends on the
    rows and ``seed`` alone.

    A null text has no words.  Documents without a source form a source of their own.
    The documents of a source without any words are not taken.  Rows that repeat an id
    count as documents of their own.  Other columns are ignored; an empty table gives an
    empty result.
    """
    plan = _plan(docs.select(*_sizes(id_col, text_col, source_col)), weights, total_share, most_copies, seed)
    return plan.select(F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def _plan(sizes: DataFrame, weights: Sequence[float], total_share: float, most_copies: float, seed: int) -> DataFrame:
    """Add ``source_size, target, copies`` to ``id, source, size`` rows."""
    sizes = cut_lineage(sizes)
    targets = cut_lineage(source_targets(sizes, weights, total_share, most_copies))

    row_order = ["source", "size", "shuffled", "id"]
    ranged = cut_lineage(
        sizes.withColumn("shuffled", F.xxhash64(F.lit(seed), "id")).repartitionByRange(*row_order).withColumn("part", F.spark_partition_id())
    )
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut_lineage(ranged.groupBy("source", "part").agg(F.count("*").alias("n")).select(
        "source", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")
    ))
    starts = cut_lineage(starts.join(targets, starts["source"].eqNullSafe(targets["source"])).select(
        starts["source"], "part", "start", "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("expected"),
        (F.pmod(F.xxhash64(F.lit(seed), starts["source"]), F.lit(1 << 30)) / (1 << 30)).alias("offset"),
    ))
    own = Window.partitionBy("source", "part").orderBy(*row_order[1:])
    placed = ranged.withColumn("place", F.row_number().over(own))
    at = F.col("start") + F.col("place")
    copies = F.floor(at * F.col("expected") + F.col("offset")) - F.floor((at - 1) * F.col("expected") + F.col("offset"))
    return placed.join(starts, (placed["part"] == starts["part"]) & placed["source"].eqNullSafe(starts["source"])).select(
        "id", placed["source"], "size", "source_size", "target", copies.alias("copies")
    )


def mix_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    most_copies: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as :func:`mixing_plan` says, with its columns.

    Rows that repeat an id are copied each by their own plan; only those with the same id, source
    and size are all copied as often as the most copied one of them.
    """
    sizes = _sizes(id_col, text_col, source_col)
    plan = _plan(docs.select(*sizes), weights, total_share, most_copies, seed)
    plan = cut_lineage(plan.groupBy("id", "source", "size").agg(F.max("copies").cast("int").alias("copies")).where("copies > 0"))
    rows = docs.select(*sizes, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    own = (rows["id"] == plan["id"]) & (rows["size"] == plan["size"]) & rows["source"].eqNullSafe(plan["source"])
    return rows.join(plan, own).select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")
