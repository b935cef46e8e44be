"""Friendship pairs and hour-of-day histograms.

A friendship line names two users; the histograms count distinct pairs per
hour of the day.  ``canonical`` pairs are direction-free (least, greatest);
``legacy`` pairs reproduce the ordering behind earlier published histograms, which keeps
``(a, b)`` when ``a < b`` and otherwise ``(a, 0)``, so mirrored lines stay
apart and ``(5,1)``, ``(5,2)`` merge.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialstream.functions.fields import hour_slot, window_start

PAIRS_CANONICAL = "canonical"
PAIRS_LEGACY = "legacy"


def friendships_only(friendships: DataFrame) -> DataFrame:
    """Accepted friendship rows without the control markers."""
    return friendships.where(~F.col("is_marker"))


def friendship_pairs(friendships: DataFrame, pairs: str = PAIRS_CANONICAL, extra: Iterable[str] = ("delivery_id",)) -> DataFrame:
    """Project non-marker friendships to ``ts, hour_slot, user_lo, user_hi`` and the ``extra`` columns."""
    a, b = F.col("user_id_1"), F.col("user_id_2")
    if pairs == PAIRS_CANONICAL:
        lo, hi = F.least(a, b), F.greatest(a, b)
    elif pairs == PAIRS_LEGACY:
        lo, hi = a, F.when(a < b, b).otherwise(F.lit(0).cast("long"))
    else:
        raise ValueError(f"pairs must be {PAIRS_CANONICAL!r} or {PAIRS_LEGACY!r}, not {pairs!r}")
    return friendships_only(friendships).select(
        *extra,
        "ts",
        hour_slot("ts").alias("hour_slot"),
        lo.alias("user_lo"),
        hi.alias("user_hi"),
    )


def distinct_pairs_per_window(pairs: DataFrame, seconds: int) -> DataFrame:
    """Distinct ``window_start, hour_slot, user_lo, user_hi`` with at least one line."""
    return pairs.select(
        window_start("ts", seconds).alias("window_start"), "hour_slot", "user_lo", "user_hi"
    ).distinct()


def distinct_pairs_per_windows(pairs: DataFrame, grains: Mapping[str, int]) -> DataFrame:
    """Distinct pairs per window for several window lengths in one aggregation."""
    tags = F.array(
        *[
            F.struct(F.lit(label).alias("grain"), window_start("ts", seconds).alias("window_start"))
            for label, seconds in grains.items()
        ]
    )
    return pairs.select("hour_slot", "user_lo", "user_hi", F.inline(tags)).distinct()


def count_by_slot(distinct_pairs: DataFrame, keys: Iterable[str] = ("window_start",)) -> DataFrame:
    """Distinct pairs per (keys, hour_slot): ``*keys, hour_slot, friendships``."""
    return distinct_pairs.groupBy(*keys, "hour_slot").agg(F.count(F.lit(1)).alias("friendships"))


def hours_per_window(friendships: DataFrame, seconds: int, pairs: str = PAIRS_CANONICAL) -> DataFrame:
    """Histogram of distinct pairs per window and hour slot.

    A pair counts once per (window, slot) however often it repeats.  Two
    aggregations: the first deduplicates over the full pair key space (the
    wide shuffle), the second counts the few (window, slot) groups after a
    map-side partial count.
    """
    return count_by_slot(distinct_pairs_per_window(friendship_pairs(friendships, pairs), seconds))


def hours_all_time(friendships: DataFrame, distinct: bool = True) -> DataFrame:
    """Friendships per hour slot over the whole stream: ``hour_slot, friendships``.

    ``distinct=True`` counts distinct canonical pairs per slot; ``False``
    counts every accepted non-marker line, repeats included.
    """
    pairs = friendship_pairs(friendships, PAIRS_CANONICAL)
    if distinct:
        pairs = pairs.select("hour_slot", "user_lo", "user_hi").distinct()
    return pairs.groupBy("hour_slot").agg(F.count(F.lit(1)).alias("friendships"))
