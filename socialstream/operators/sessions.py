"""Users over time: activity sessions and weekly retention.

Lines are first counted per user and half hour (or week) with map-side
partial aggregation, so a very active user costs a row per half hour, however
many lines they sent, before any window orders one user's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialstream.functions.fields import window_start
from socialstream.operators.activity import KIND_COMMENT, KIND_FRIENDSHIP, KIND_POST
from socialstream.operators.windows import WEEK, with_window


def user_sessions(actions: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each user: neighbouring lines at most ``gap_seconds`` apart belong together.

    ``user_id, session_start, session_end, friendships, posts, comments``.
    Lines within one slot of ``gap_seconds`` are always one session, so only
    slots need to be compared with their predecessor.
    """
    counts = {"friendships": KIND_FRIENDSHIP, "posts": KIND_POST, "comments": KIND_COMMENT}
    slots = actions.groupBy("user_id", window_start("ts", gap_seconds).alias("slot")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        *[F.count_if(F.col("kind") == kind).alias(name) for name, kind in counts.items()],
    )
    by_user = Window.partitionBy("user_id").orderBy("slot")
    silence = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(by_user))
    starts = F.when(silence <= gap_seconds * 1_000_000, 0).otherwise(1)
    return (
        slots.withColumn("starts", starts)
        .withColumn("session", F.sum("starts").over(by_user))
        .groupBy("user_id", "session")
        .agg(
            F.min("first_ts").alias("session_start"),
            F.max("last_ts").alias("session_end"),
            *[F.sum(name).alias(name) for name in counts],
        )
        .drop("session")
    )


def weekly_retention(actions: DataFrame) -> DataFrame:
    """Users of each first-active week who are active again in later weeks.

    ``cohort_start, week_start, cohort_users, active_users, share``; weeks
    without an active user of the cohort give no row.
    """
    weeks = with_window(actions, WEEK).select("user_id", F.col("window_start").alias("week_start")).distinct()
    cohort = F.min("week_start").over(Window.partitionBy("user_id"))
    active = (
        weeks.withColumn("cohort_start", cohort)
        .groupBy("cohort_start", "week_start")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # Every user of a cohort is active in its first week.
    cohort_users = F.max(F.when(F.col("week_start") == F.col("cohort_start"), F.col("active_users"))).over(
        Window.partitionBy("cohort_start")
    )
    return active.withColumn("cohort_users", cohort_users).select(
        "cohort_start", "week_start", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("share")
    )
