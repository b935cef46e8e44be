"""Top-k per window.

``row_number`` over a window partitioned by the window start with ``rank <=
k`` lets Catalyst insert a partial ``WindowGroupLimit`` before the exchange,
so each map task ships at most ``k`` rows per window instead of every
(window, id) count; the final sort per window then sees only
``tasks * k`` rows however many ids the window holds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIES_KEEP = "keep"
TIES_COLLAPSE = "collapse"


def top_k_per_window(
    counts: DataFrame,
    id_col: str,
    score_col: str,
    k: int = 10,
    ties: str = TIES_KEEP,
    partition: Iterable[str] = ("window_start",),
) -> DataFrame:
    """The ``k`` highest scores per partition key, with their rank 1..k.

    ``ties="keep"`` ranks every id, ties ordered by id ascending.
    ``ties="collapse"`` keeps one row per distinct score, the smallest id
    having it, which is how a ranking keyed by score alone behaves.
    Output: ``*partition, rank, id_col, score_col``.
    """
    partition = list(partition)
    if ties == TIES_COLLAPSE:
        counts = counts.groupBy(*partition, score_col).agg(F.min(id_col).alias(id_col))
    elif ties != TIES_KEEP:
        raise ValueError(f"ties must be {TIES_KEEP!r} or {TIES_COLLAPSE!r}, not {ties!r}")
    order = Window.partitionBy(*partition).orderBy(F.desc(score_col), F.asc(id_col))
    return (
        counts.select(*partition, id_col, score_col)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(*partition, "rank", id_col, score_col)
    )
