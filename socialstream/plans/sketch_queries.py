"""Approximate and predictive queries: delay quantiles, distinct counts,
heavy hitters and next-day comment forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialstream.operators.activity import direct_comments, union_activity, user_actions
from socialstream.operators.forecast import hourly_counts, lifetime_curve, next_day_forecast, post_created
from socialstream.operators.friendships import friendships_only
from socialstream.operators.sketches import approx_distinct, approx_quantiles, approx_top_k
from socialstream.operators.windows import DAY, HOUR, with_window
from socialstream.plans import inputs
from socialstream.session import cut_lineage

QUANTILES = [0.5, 0.9, 0.99]


def arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per input queue: lines, approximate p50/p90/p99 and exact maximum of arrival delay (seconds)."""
    extra = ("received_at",)
    rows = union_activity(
        friendships_only(inputs.friendships(spark, folder, extra)).select(F.lit("friendship").alias("feed"), "ts", "received_at"),
        inputs.posts(spark, folder, extra).select(F.lit("post").alias("feed"), "ts", "received_at"),
        inputs.comments(spark, folder, extra).select(F.lit("comment").alias("feed"), "ts", "received_at"),
    )
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return (
        rows.select("feed", delay.alias("delay"))
        .groupBy("feed")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            approx_quantiles("delay", QUANTILES).alias("q"),
            F.max("delay").alias("max_delay"),
        )
        .select("feed", "rows", *[F.col("q")[i].alias(f"p{round(q * 100)}") for i, q in enumerate(QUANTILES)], "max_delay")
    )


def approx_distinct_commenters_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct users commenting directly on each post per day."""
    direct = with_window(direct_comments(inputs.comments(spark, folder)), DAY)
    return direct.groupBy("window_start", "post_id").agg(approx_distinct("user_id").alias("commenters"))


def approx_active_users_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct acting users per hour across the three queues."""
    actions = with_window(
        user_actions(inputs.friendships(spark, folder), inputs.posts(spark, folder), inputs.comments(spark, folder)),
        HOUR,
    )
    return actions.groupBy("window_start").agg(approx_distinct("user_id").alias("active_users"))


def approx_top_posts_daily(spark: SparkSession, folder: str, epsilon: float = 0.001) -> DataFrame:
    """Daily heavy-hitter posts by direct comments, estimates within ``epsilon`` of the day's total."""
    direct = with_window(direct_comments(inputs.comments(spark, folder)), DAY)
    return approx_top_k(direct, "window_start", "post_id", k=10, epsilon=epsilon).withColumnRenamed(
        "estimate", "comments_est"
    )


def comment_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per post and comment day: the forecast of next-day direct comments and the actual count."""
    return next_day_forecast(direct_comments(inputs.comments(spark, folder)), inputs.posts(spark, folder))


def post_lifetime_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How fast posts collect their direct comments: ``hour, comments, share``.

    ``comments`` are the direct comment lines whose hour comes exactly
    ``hour`` hours after the hour their post was created (its earliest
    accepted line, else its first comment; earlier comments count at 0);
    ``share`` is the cumulative share of all of them
    up to that hour.  The same curve drives ``comment_volume_forecast``.
    """
    # Parsed once and checkpointed: the counts feed the curve, the creation times and the total.
    hourly = cut_lineage(hourly_counts(direct_comments(inputs.comments(spark, folder))))
    curve = lifetime_curve(hourly, post_created(hourly, inputs.posts(spark, folder)))
    previous = F.lag("share", 1, 0.0).over(Window.orderBy("hour"))
    total = hourly.agg(F.sum("n")).scalar()
    return curve.select("hour", F.round((F.col("share") - previous) * total).cast("long").alias("comments"), "share")
