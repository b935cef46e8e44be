"""Next-day comment forecasts per post from its comment history so far.

Comments on a post follow a common lifetime curve: most arrive within a day
or two of the post.  The curve is learned once over all posts as ``F(h)``,
the share of direct comments whose hour comes at most ``h`` hours after the
hour of their post (one row per hour up to the greatest age that occurs; beyond
it the share is 1).  At the end of each day ``T`` on which a post
drew comments, with ``n`` comments so far and ``a`` whole hours between the
post's hour and the last hour of day ``T``:

    expected total      N = n / F(a)
    forecast for T + 1  N * (F(a + 24) - F(a))

The post's creation time is its earliest accepted line, or its first
comment when the post itself was never seen.  The actual count of day
``T+1`` is attached (null past the last day seen) so forecasts can be scored
on held-out days; ``fit_until`` restricts the curve to comments before a
cut-off for such scoring.

Comments are read once, into counts per post and hour, which are
checkpointed; the curve, the daily counts and the creation times all derive
from that much smaller table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialstream.session import cut_lineage

def _hour_number(ts: str) -> F.Column:
    return F.floor(F.unix_seconds(ts) / 3600)


def hourly_counts(direct: DataFrame) -> DataFrame:
    """Direct comments per post and epoch hour: ``post_id, hour, n, first_ts``."""
    return direct.groupBy("post_id", _hour_number("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts")
    )


def post_created(hourly: DataFrame, posts: DataFrame) -> DataFrame:
    """Creation hour per commented post: ``post_id, created_hour``."""
    seen = posts.groupBy("post_id").agg(F.min("ts").alias("post_ts"))
    first = hourly.groupBy("post_id").agg(F.min("first_ts").alias("first_comment"))
    created = F.coalesce("post_ts", "first_comment")
    return first.join(seen, "post_id", "left").select("post_id", F.floor(F.unix_seconds(created) / 3600).alias("created_hour"))


def lifetime_curve(hourly: DataFrame, created: DataFrame) -> DataFrame:
    """``hour, share``: share of comments at most ``hour`` hours after their post's hour."""
    delay = F.greatest(F.col("hour") - F.col("created_hour"), F.lit(0)).cast("int")
    hist = hourly.join(created, "post_id").groupBy(delay.alias("age")).agg(F.sum("n").alias("n"))
    hist = cut_lineage(hist)
    dense = hist.agg(F.max("age").alias("oldest")).select(F.explode(F.sequence(F.lit(0), F.col("oldest"))).alias("age"))
    # One row per hour of age, however many comments there are, so single ordered windows are fine.
    running = Window.orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(F.lit(1))
    filled = dense.join(hist, "age", "left").select("age", F.coalesce("n", F.lit(0)).alias("n"))
    return filled.select(
        F.col("age").alias("hour"),
        (F.sum("n").over(running) / F.greatest(F.sum("n").over(total), F.lit(1))).alias("share"),
    )


def next_day_forecast(
    direct: DataFrame,
    posts: DataFrame,
    fit_until: dt.datetime | None = None,
) -> DataFrame:
    """``post_id, window_start, comments, forecast_next_day, actual_next_day``."""
    hourly = cut_lineage(hourly_counts(direct))
    created = post_created(hourly, posts)
    training = hourly
    if fit_until is not None:
        training = hourly.where(F.col("hour") < F.floor(F.unix_seconds(F.lit(fit_until).cast("timestamp")) / 3600))
    curve = cut_lineage(lifetime_curve(training, created))

    daily = hourly.groupBy("post_id", F.floor(F.col("hour") / 24).alias("day")).agg(F.sum("n").alias("comments"))
    so_far = Window.partitionBy("post_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    age = (F.col("day") + 1) * 24 - 1 - F.col("created_hour")
    state = daily.join(created, "post_id").select(
        "post_id",
        "day",
        "comments",
        F.sum("comments").over(so_far).alias("so_far"),
        F.greatest(age, F.lit(0)).cast("int").alias("h_now"),
        F.greatest(age + 24, F.lit(0)).cast("int").alias("h_next"),
    )
    now = curve.select(F.col("hour").alias("h_now"), F.col("share").alias("f_now"))
    later = curve.select(F.col("hour").alias("h_next"), F.col("share").alias("f_next"))
    expected_total = F.when(F.col("f_now") > 0, F.col("so_far") / F.col("f_now")).otherwise(F.col("so_far"))
    known = state.join(now, "h_now", "left").join(later, "h_next", "left").fillna(1.0, ["f_now", "f_next"])
    forecasts = known.select(
        "post_id", "day", "comments", (expected_total * (F.col("f_next") - F.col("f_now"))).alias("forecast_next_day")
    )

    # Last day with any direct comment, as a scalar subquery.
    last_day = daily.agg(F.max("day")).scalar()
    nxt = daily.select("post_id", (F.col("day") - 1).alias("day"), F.col("comments").alias("next_comments"))
    return forecasts.join(nxt, ["post_id", "day"], "left").select(
        "post_id",
        F.timestamp_seconds(F.col("day") * 86400).alias("window_start"),
        F.col("comments").cast("long").alias("comments"),
        "forecast_next_day",
        F.when(F.col("day") < last_day, F.coalesce("next_comments", F.lit(0))).cast("long").alias("actual_next_day"),
    )
