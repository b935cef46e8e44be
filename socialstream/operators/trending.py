"""Trending posts: every comment counts, and loses half its weight in each half-life.

All weights shrink at the same rate, so the order of posts changes only when one gets a comment.
Comments are weighted forward in time from the start of a period of 120 half-lives (Cormode,
Shkapenyuk, Srivastava and Xu, "Forward decay", 2009); partial sums then add up without rescaling.
A new period keeps the numbers small over years, and takes over the sum of the one before.

A post can only be among the best ``k`` later if it is among the best ``k`` of those last
commented on in the same hour, since these all keep their lead over it.  So each hour passes on
``k`` posts, whatever the number of posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialstream.operators.ranking import top_k_per_window
from socialstream.operators.windows import HOUR
from socialstream.session import cut_lineage

PERIOD_HALF_LIVES = 120


def trending_posts(comments: DataFrame, half_life_hours: int = 6, k: int = 10, least_score: float = 0.001) -> DataFrame:
    """``window_start, rank, post_id, score`` at the end of every hour with a comment, from ``ts, post_id`` rows."""
    period = PERIOD_HALF_LIVES * half_life_hours
    decay = lambda hours: F.pow(F.lit(2.0), -hours / half_life_hours)
    seconds = F.unix_micros("ts") / 1_000_000
    hour = F.floor(seconds / HOUR).alias("hour")
    hourly = comments.groupBy("post_id", hour).agg(F.sum(decay((F.floor(seconds / HOUR) + 1) - seconds / HOUR)).alias("fresh"))
    hourly = cut_lineage(hourly.withColumn("period", F.floor(F.col("hour") / period)))

    since_start = F.col("hour") - F.col("period") * period
    forward = F.col("fresh") / decay(since_start)
    before = hourly.groupBy("post_id", (F.col("period") + 1).alias("period")).agg(F.sum(forward).alias("before"))
    in_period = Window.partitionBy("post_id", "period").orderBy("hour")
    total = F.sum(forward).over(in_period) + F.coalesce("before", F.lit(0.0)) * 2.0**-PERIOD_HALF_LIVES
    following = F.lead("hour").over(Window.partitionBy("post_id").orderBy("hour"))
    scored = hourly.join(before, ["post_id", "period"], "left").select("post_id", "hour", (total * decay(since_start)).alias("score"), following.alias("following"))

    best = Window.partitionBy("hour").orderBy(F.desc("score"), "post_id")
    leading = scored.withColumn("place", F.row_number().over(best)).where((F.col("place") <= k) & (F.col("score") >= least_score))
    fades = F.col("hour") + F.floor(half_life_hours * F.log2(F.col("score") / least_score)) + 1
    last = F.least(F.coalesce(F.col("following") - 1, fades), fades)
    later = leading.select("post_id", "score", F.col("hour").alias("since"), F.explode(F.sequence("hour", last)).alias("hour"))
    later = later.join(hourly.select("hour").distinct(), "hour").select(
        F.timestamp_seconds(F.col("hour") * HOUR).alias("window_start"), "post_id", (F.col("score") * decay(F.col("hour") - F.col("since"))).alias("score")
    )
    return top_k_per_window(later.where(F.col("score") >= least_score), "post_id", "score", k=k)
