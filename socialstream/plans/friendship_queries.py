"""Friendship queries: pairs, hour-of-day histograms and marker snapshots.

The histograms answer "how many distinct friendships form in each hour of
the day", per day (channel ``query1_24h``), per week (``query1_7d``) and over
the whole stream (``query1_4ever``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialstream.operators.friendships import (
    PAIRS_CANONICAL,
    PAIRS_LEGACY,
    distinct_pairs_per_window,
    friendship_pairs,
    hours_all_time,
    hours_per_window,
)
from socialstream.operators.render import histogram_lines
from socialstream.operators.snapshots import marker_snapshots
from socialstream.operators.windows import DAY, WEEK
from socialstream.plans import inputs


def canonical_friendship_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each friendship's hour slot and direction-free pair (least, greatest)."""
    return friendship_pairs(inputs.friendships(spark, folder), PAIRS_CANONICAL)


def legacy_friendship_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each friendship's hour slot and its legacy pair, for comparison with earlier published histograms."""
    return friendship_pairs(inputs.friendships(spark, folder), PAIRS_LEGACY)


def distinct_pairs_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct canonical pairs per day and hour slot (what the daily histogram counts)."""
    return distinct_pairs_per_window(canonical_friendship_pairs(spark, folder), DAY)


def distinct_pairs_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct canonical pairs per week and hour slot (what the weekly histogram counts)."""
    return distinct_pairs_per_window(canonical_friendship_pairs(spark, folder), WEEK)


def friendship_hours_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct friendships per hour of the day, per day (``query1_24h``)."""
    return hours_per_window(inputs.friendships(spark, folder), DAY, PAIRS_CANONICAL)


def friendship_hours_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct friendships per hour of the day, per week (``query1_7d``)."""
    return hours_per_window(inputs.friendships(spark, folder), WEEK, PAIRS_CANONICAL)


def friendship_hours_daily_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The daily histogram with legacy pair ordering, for comparison with earlier published results."""
    return hours_per_window(inputs.friendships(spark, folder), DAY, PAIRS_LEGACY)


def friendship_hours_weekly_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly histogram with legacy pair ordering, for comparison with earlier published results."""
    return hours_per_window(inputs.friendships(spark, folder), WEEK, PAIRS_LEGACY)


def friendship_hours_all_time(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct friendships per hour slot over the whole stream (``query1_4ever``)."""
    return hours_all_time(inputs.friendships(spark, folder), distinct=True)


def friendship_hours_all_time_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Friendship lines per hour slot over the whole stream, repeats counted."""
    return hours_all_time(inputs.friendships(spark, folder), distinct=False)


def friendship_marker_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """On each control marker, its hour slot's cumulative friendship count so far."""
    return marker_snapshots(inputs.friendships(spark, folder, extra=("received_at",)))


def histogram_lines_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The daily histogram as one text line per day."""
    return histogram_lines(friendship_hours_daily(spark, folder))


def histogram_lines_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly histogram as one text line per week."""
    return histogram_lines(friendship_hours_weekly(spark, folder))


def self_friendships(spark: SparkSession, folder: str) -> DataFrame:
    """Friendship lines that pair a user with themself."""
    return (
        inputs.friendships(spark, folder)
        .where(~F.col("is_marker") & (F.col("user_id_1") == F.col("user_id_2")))
        .select("delivery_id", "ts", F.col("user_id_1").alias("user_id"))
    )


def mirrored_friendships(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs recorded in both directions, with the line count of each direction.

    One aggregation keyed by the canonical pair counts both directions at
    once; no self join.
    """
    f = inputs.friendships(spark, folder).where(~F.col("is_marker") & (F.col("user_id_1") != F.col("user_id_2")))
    a, b = F.col("user_id_1"), F.col("user_id_2")
    return (
        f.select(F.least(a, b).alias("user_lo"), F.greatest(a, b).alias("user_hi"), (a < b).alias("lo_started"))
        .groupBy("user_lo", "user_hi")
        .agg(
            F.count_if(F.col("lo_started")).alias("lo_first"),
            F.count_if(~F.col("lo_started")).alias("hi_first"),
        )
        .where((F.col("lo_first") > 0) & (F.col("hi_first") > 0))
    )


def repeat_friendships(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs recorded more than once in either direction, with their time span."""
    return (
        canonical_friendship_pairs(spark, folder)
        .groupBy("user_lo", "user_hi")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .where(F.col("lines") >= 2)
    )
