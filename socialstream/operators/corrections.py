"""Windows whose published line lacks late rows, with the corrected line.

Without allowed lateness a window closes as soon as a line of the same queue with an event time at
or after its end has arrived; lines of the window that come later are missing from what was
published.  One row can be late for its hour and in time for its day.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialstream.functions.fields import window_start
from socialstream.operators.arrival import max_before
from socialstream.operators.ranking import top_k_per_window
from socialstream.operators.render import histogram_lines, ranking_lines
from socialstream.session import cut_lineage

WINDOW = ["channel", "window_start"]


def with_latest_before(rows: DataFrame) -> DataFrame:
    """Rows of one queue with ``latest``, the largest event time that arrived before each."""
    return cut_lineage(max_before(rows, "ts", "latest").drop("received_at", "delivery_id"))


def _per_window(rows: DataFrame, channels: Mapping[str, int]) -> DataFrame:
    """One row per row and channel: adds ``channel, window_start, late``."""
    windows = []
    for channel, seconds in channels.items():
        start = window_start(F.col("ts"), seconds)
        late = F.coalesce(F.col("latest") >= start + F.expr(f"INTERVAL {seconds} SECONDS"), F.lit(False))
        windows.append(F.struct(F.lit(channel).alias("channel"), start.alias("window_start"), late.alias("late")))
    return rows.select("*", F.inline(F.array(*windows)))


def _differing(final: DataFrame, published: DataFrame, late: DataFrame) -> DataFrame:
    lines = final.withColumnRenamed("line", "final_line").join(published.withColumnRenamed("line", "published_line"), WINDOW, "left")
    changed = lines.where(~F.col("published_line").eqNullSafe(F.col("final_line")))
    return changed.join(late, WINDOW).select(*WINDOW, "late_rows", "published_line", "final_line")


def late_histograms(pairs: DataFrame, channels: Mapping[str, int]) -> DataFrame:
    """Corrections of histogram channels from ``ts, latest, hour_slot, user_lo, user_hi`` rows."""
    distinct = _per_window(pairs, channels).groupBy(*WINDOW, "hour_slot", "user_lo", "user_hi").agg(
        F.min("late").alias("missed"), F.count_if("late").alias("late_rows")
    )
    slots = cut_lineage(distinct.groupBy(*WINDOW, "hour_slot").agg(
        F.count(F.lit(1)).alias("friendships"), F.count_if(~F.col("missed")).alias("in_time"), F.sum("late_rows").alias("late_rows")
    ))
    in_time = slots.select(*WINDOW, "hour_slot", F.col("in_time").alias("friendships"))
    late = slots.groupBy(*WINDOW).agg(F.sum("late_rows").alias("late_rows"))
    return _differing(histogram_lines(slots, ["channel"]), histogram_lines(in_time, ["channel"]), late)


def late_rankings(actions: DataFrame, channels: Mapping[str, int], k: int = 10) -> DataFrame:
    """Corrections of top-k channels from ``ts, latest, id`` rows, each counting one for its id."""
    counts = cut_lineage(_per_window(actions, channels).groupBy(*WINDOW, "id").agg(
        F.count(F.lit(1)).alias("score"), F.count_if(~F.col("late")).alias("in_time")
    ))
    lines = lambda scores: ranking_lines(top_k_per_window(scores, "id", "score", k=k, partition=WINDOW), "id", "score", ["channel"])
    in_time = counts.where("in_time > 0").select(*WINDOW, "id", F.col("in_time").alias("score"))
    late = counts.groupBy(*WINDOW).agg(F.sum(F.col("score") - F.col("in_time")).alias("late_rows"))
    return _differing(lines(counts), lines(in_time), late)
