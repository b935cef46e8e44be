"""Cumulative per-slot friendship counts, snapshotted on control markers.

Each control marker reports how many friendship lines of its hour slot have
arrived so far (``received_at`` not after the marker's).  Counts never reset
and include repeats.

Sorting all lines of a slot by arrival would leave at most 24 tasks doing
all the work.  This is a distributed prefix scan instead (see
:mod:`socialstream.operators.arrival`): lines and markers are
range-partitioned on ``(received_at, kind, delivery_id)`` with lines before
markers on equal arrival times, and checkpointed.  Per partition and slot
the line counts form a table of ``partitions x 24`` rows; a running
sum over it gives each marker the lines of earlier partitions, and a window
within its own partition adds the lines there that came no later than it.
Every group is bounded by the size of one range partition, even when a
third of the rows arrive at the same instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialstream.functions.fields import hour_slot
from socialstream.operators.arrival import range_parts

SLOTS = 24


def marker_snapshots(friendships: DataFrame, partitions: int | None = None) -> DataFrame:
    """Snapshots ``marker_delivery_id, marker_ts, hour_slot, friendships``.

    ``friendships`` are accepted friendship rows with ``received_at``,
    markers flagged by ``is_marker``.
    """
    narrow = friendships.select(
        "delivery_id",
        "ts",
        "received_at",
        hour_slot("ts").alias("hour_slot"),
        F.col("is_marker").cast("int").alias("kind"),
    )
    ranged, n_parts = range_parts(narrow, ["received_at", "kind", "delivery_id"], partitions)

    # Lines of each (partition, slot) on a dense grid, so every cell has a
    # row; the grid has partitions x 24 rows and is built by a generator.
    counts = ranged.where(F.col("kind") == 0).groupBy("_part", "hour_slot").agg(F.count(F.lit(1)).alias("n"))
    grid = ranged.sparkSession.range(n_parts).select(
        F.col("id").cast("int").alias("_part"), F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))).alias("hour_slot")
    )
    earlier_parts = Window.partitionBy("hour_slot").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = grid.join(counts, ["_part", "hour_slot"], "left").select(
        "_part", "hour_slot", F.coalesce(F.sum("n").over(earlier_parts), F.lit(0)).alias("earlier")
    )

    # Lines of the marker's own partition and slot that arrived no later than it.
    in_part = Window.partitionBy("_part", "hour_slot").orderBy("received_at", "kind", "delivery_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    markers = ranged.withColumn("local", F.sum(1 - F.col("kind")).over(in_part)).where(F.col("kind") == 1)
    # The prefix table has partitions x 24 rows; Spark broadcasts it when its
    # measured size allows and shuffles it otherwise.
    return markers.join(earlier, ["_part", "hour_slot"], "left").select(
        F.col("delivery_id").alias("marker_delivery_id"),
        F.col("ts").alias("marker_ts"),
        "hour_slot",
        (F.col("earlier") + F.col("local")).cast("long").alias("friendships"),
    )
