"""Queries over the raw deliveries: ingest, quarantine, redeliveries, arrival.

These read the captured queue tables directly and report on every delivery,
accepted or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialstream.functions.fields import window_start
from socialstream.operators import ingest as ing
from socialstream.operators.activity import union_activity
from socialstream.operators.arrival import max_before
from socialstream.operators.windows import HOUR
from socialstream.plans.inputs import land_feed
from socialstream.session import cut_lineage, new_run_folder, use_utc
from socialstream.sources.feeds import FEED_TABLES, feed_lines as read_feed_lines, read_feed, read_results

FEEDS = list(FEED_TABLES)


def _parsed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    use_utc(spark)
    return ing.PARSERS[feed](read_feed(spark, folder, feed))


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery of the three input queues as a plain line tagged with its queue."""
    use_utc(spark)
    return read_feed_lines(spark, folder)


def _landed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Land a queue as a typed table with quarantine in a fresh folder; return the typed rows."""
    return land_feed(spark, folder, feed, new_run_folder(spark, f"ingest_{feed}")).select(*ing.COLUMNS[feed])


def ingest_friendships(spark: SparkSession, folder: str) -> DataFrame:
    """Typed friendship rows, markers flagged; bad lines go to the quarantine."""
    return _landed(spark, folder, "friendship")


def ingest_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed post rows; one row per accepted delivery."""
    return _landed(spark, folder, "post")


def ingest_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Typed comment rows with exactly one parent (a post or a comment)."""
    return _landed(spark, folder, "comment")


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery the three ingest rules reject: ``feed, delivery_id, line, reason``."""
    return union_activity(
        *[
            ing.rejected(_parsed(spark, folder, feed)).select(F.lit(feed).alias("feed"), *ing.REJECT_COLUMNS)
            for feed in FEEDS
        ]
    )


def event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Event time of every delivery, null where the time field is invalid."""
    use_utc(spark)
    return union_activity(
        *[
            ing.event_times(read_feed(spark, folder, feed)).select(F.lit(feed).alias("feed"), "delivery_id", "ts")
            for feed in FEEDS
        ]
    )


def feed_ingest_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per queue: deliveries, accepted, rejected, markers and distinct line texts."""
    parts = []
    for feed in FEEDS:
        parsed = _parsed(spark, folder, feed)
        ok = F.col("reason").isNull()
        marker = ok & F.col("is_marker") if feed == "friendship" else F.lit(False)
        parts.append(
            parsed.agg(
                F.count(F.lit(1)).alias("deliveries"),
                F.count_if(ok).alias("accepted"),
                F.count_if(marker).alias("markers"),
                F.count_distinct("line").alias("distinct_lines"),
            ).select(
                F.lit(feed).alias("feed"),
                "deliveries",
                "accepted",
                (F.col("deliveries") - F.col("accepted")).alias("rejected"),
                "markers",
                "distinct_lines",
            )
        )
    return union_activity(*parts)


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null messages of all four tables: ``feed, delivery_id, received_at, channel, message``."""
    use_utc(spark)
    logs = [
        read_feed(spark, folder, feed).select(
            F.lit(feed).alias("feed"),
            "delivery_id",
            "received_at",
            F.lit(None).cast("string").alias("channel"),
            F.col("line").alias("message"),
        )
        for feed in FEEDS
    ]
    results = read_results(spark, folder).select(
        F.lit("result").alias("feed"), "delivery_id", "received_at", "channel", F.col("body").alias("message")
    )
    return union_activity(*logs, results).where(F.col("message").isNotNull())


def distinct_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """First delivery of each distinct message text per table, with its number of copies.

    A single aggregation keyed by the exact text: map-side partial
    aggregation keeps a hot message (a header resent many times) from
    landing in one task.
    """
    return (
        _messages(spark, folder)
        .groupBy("feed", "channel", "message")
        .agg(
            F.min("delivery_id").alias("delivery_id"),
            F.min_by("received_at", "delivery_id").alias("received_at"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select("feed", "delivery_id", "received_at", "message", "channel", "copies")
    )


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries repeating an earlier delivery's exact message, with the delay since the first.

    The first deliveries of repeated texts (one row per text) are joined
    back to the deliveries on the text.  They are checkpointed first, so that
    adaptive execution can split a text that was sent very often.
    """
    messages = _messages(spark, folder)
    key = ["feed", "channel_key", "message"]
    keyed = messages.withColumn("channel_key", F.coalesce("channel", F.lit("")))
    firsts = (
        keyed.groupBy(*key)
        .agg(
            F.min("delivery_id").alias("first_delivery_id"),
            F.min_by("received_at", "delivery_id").alias("first_at"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    return (
        keyed.join(cut_lineage(firsts), key, "inner")
        .where(F.col("delivery_id") != F.col("first_delivery_id"))
        .select(
            "feed",
            "delivery_id",
            "first_delivery_id",
            ((F.unix_micros("received_at") - F.unix_micros("first_at")) / F.lit(1_000_000.0)).alias("delay_seconds"),
        )
    )


def feed_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per queue and arrival hour: deliveries, accepted, rejected and late-accepted lines."""
    parts = []
    for feed in FEEDS:
        parsed = _parsed(spark, folder, feed)
        ok = F.col("reason").isNull()
        late = ok & ((F.unix_micros("received_at") - F.unix_micros("ts")) > F.lit(HOUR * 1_000_000))
        parts.append(
            parsed.groupBy(window_start("received_at", HOUR).alias("hour_start"))
            .agg(
                F.count(F.lit(1)).alias("deliveries"),
                F.count_if(ok).alias("accepted"),
                F.count_if(late).alias("late"),
            )
            .select(
                F.lit(feed).alias("feed"),
                "hour_start",
                "deliveries",
                "accepted",
                (F.col("deliveries") - F.col("accepted")).alias("rejected"),
                "late",
            )
        )
    return union_activity(*parts)


def late_rows_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows that hourly windows with zero allowed lateness would drop.

    The watermark of a row is the largest event time among earlier-arrived
    accepted rows of its queue; the row is late when that reaches the end of
    its hour window.
    """
    rows = []
    for feed in FEEDS:
        extra = ["is_marker"] if feed == "friendship" else []
        parsed = ing.accepted(_parsed(spark, folder, feed), ["delivery_id", "received_at", "ts", *extra])
        if feed == "friendship":
            parsed = parsed.where(~F.col("is_marker"))
        rows.append(parsed.select(F.lit(feed).alias("feed"), "delivery_id", "received_at", "ts"))
    accepted = union_activity(*rows)
    marked = max_before(accepted, "ts", "watermark", keys=["feed"])
    start = window_start("ts", HOUR)
    return marked.where(
        F.unix_micros("watermark") >= F.unix_micros(start) + F.lit(HOUR * 1_000_000)
    ).select("feed", "delivery_id", "ts", start.alias("window_start"), "watermark")
