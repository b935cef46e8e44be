"""Whole jobs: each ingests its queues, computes every window length of its
channels in one pass, and writes and publishes one output per channel.

Jobs and channels:

- friendship histogram: ``query1_24h`` (day), ``query1_7d`` (week)
- all-time friendships: ``query1_4ever`` (a snapshot per control marker)
- top posts: ``query2_1h``, ``query2_1d``, ``query2_1w``
- top users: ``query3_1h``, ``query3_1d``, ``query3_1w``
- result store: documents from the eight windowed channels

A ``run_*`` function writes everything below an output folder: the queues
parsed into accepted and quarantined rows, the typed result, one text folder
and one published output per channel.  It returns the typed result as stored,
and replaces earlier output only when ``overwrite`` is set.  The functions of
``(spark, folder)`` run the same job into a fresh folder on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialstream.operators import ingest as ing
from socialstream.operators.activity import direct_comments, union_activity, user_actions
from socialstream.operators.documents import channel_summary, is_subscribed, malformed_messages, to_documents
from socialstream.operators.friendships import (
    PAIRS_CANONICAL,
    count_by_slot,
    distinct_pairs_per_windows,
    friendship_pairs,
)
from socialstream.operators.ranking import TIES_KEEP, top_k_per_window
from socialstream.operators.render import histogram_lines, ranking_lines, snapshot_message, snapshot_text
from socialstream.operators.snapshots import marker_snapshots
from socialstream.operators.windows import DAY, HOUR, WEEK, count_per_windows
from socialstream.plans.feed_queries import feed_ingest_totals
from socialstream.plans.inputs import accepted_feed, land_feed
from socialstream.session import cut_lineage, new_run_folder, use_utc
from socialstream.sinks.files import (
    as_messages,
    output_path,
    publish_results,
    read_documents,
    store_table,
    write_documents,
    write_text,
    write_text_per_channel,
)
from socialstream.sources.feeds import read_results

# Output channels of each windowed job and their window lengths.
HISTOGRAM_CHANNELS = {"query1_24h": DAY, "query1_7d": WEEK}
POST_CHANNELS = {"query2_1h": HOUR, "query2_1d": DAY, "query2_1w": WEEK}
USER_CHANNELS = {"query3_1h": HOUR, "query3_1d": DAY, "query3_1w": WEEK}
ALL_TIME_CHANNEL = "query1_4ever"


# ---------------------------------------------------------------------------
# Typed results from accepted rows.


def histograms_by_channel(
    friendships: DataFrame, channels: dict[str, int] = HISTOGRAM_CHANNELS, pairs: str = PAIRS_CANONICAL
) -> DataFrame:
    """Distinct-pair histograms of every channel: ``channel, window_start, hour_slot, friendships``."""
    distinct = distinct_pairs_per_windows(friendship_pairs(friendships, pairs), channels)
    hist = count_by_slot(distinct, keys=("grain", "window_start"))
    return hist.select(F.col("grain").alias("channel"), "window_start", "hour_slot", "friendships")


def post_rankings_by_channel(
    comments: DataFrame, channels: dict[str, int] = POST_CHANNELS, k: int = 10, ties: str = TIES_KEEP
) -> DataFrame:
    """Top-k posts of every channel: ``channel, window_start, rank, post_id, comments``."""
    counts = count_per_windows(direct_comments(comments), ["post_id"], channels, name="comments")
    ranked = top_k_per_window(counts, "post_id", "comments", k=k, ties=ties, partition=("grain", "window_start"))
    return ranked.select(F.col("grain").alias("channel"), "window_start", "rank", "post_id", "comments")


def user_rankings_by_channel(
    friendships: DataFrame,
    posts: DataFrame,
    comments: DataFrame,
    channels: dict[str, int] = USER_CHANNELS,
    k: int = 10,
    ties: str = TIES_KEEP,
) -> DataFrame:
    """Top-k users of every channel: ``channel, window_start, rank, user_id, score``."""
    counts = count_per_windows(user_actions(friendships, posts, comments), ["user_id"], channels, name="score")
    ranked = top_k_per_window(counts, "user_id", "score", k=k, ties=ties, partition=("grain", "window_start"))
    return ranked.select(F.col("grain").alias("channel"), "window_start", "rank", "user_id", "score")


def histogram_channel_lines(hist: DataFrame) -> DataFrame:
    return histogram_lines(hist, keys=("channel",)).select("channel", "line")


def ranking_channel_lines(ranked: DataFrame, id_col: str, score_col: str) -> DataFrame:
    return ranking_lines(ranked, id_col, score_col, keys=("channel",)).select("channel", "line")


def windowed_channel_lines(friendships: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Text lines of the eight windowed channels from accepted rows: ``channel, line``."""
    return union_activity(
        histogram_channel_lines(histograms_by_channel(friendships)),
        ranking_channel_lines(post_rankings_by_channel(comments), "post_id", "comments"),
        ranking_channel_lines(user_rankings_by_channel(friendships, posts, comments), "user_id", "score"),
    )


# ---------------------------------------------------------------------------
# Jobs that write their outputs.


def _write_channels(lines: DataFrame, out: str, overwrite: bool) -> None:
    write_text_per_channel(lines, output_path(out, "text"), overwrite=overwrite)
    publish_results(as_messages(lines), output_path(out, "channels"), overwrite=overwrite)


def run_feed_ingest_job(spark: SparkSession, folder: str, out: str, overwrite: bool = False) -> DataFrame:
    """Land the three queues as typed tables with quarantine; returns totals per queue."""
    for feed in ing.PARSERS:
        land_feed(spark, folder, feed, out, overwrite)
    return feed_ingest_totals(spark, folder)


def run_friendship_histogram_job(
    spark: SparkSession, folder: str, out: str, overwrite: bool = False, pairs: str = PAIRS_CANONICAL
) -> DataFrame:
    """Write and publish the histograms ``query1_24h`` and ``query1_7d``."""
    friendships = land_feed(spark, folder, "friendship", out, overwrite)
    hist = store_table(histograms_by_channel(friendships, pairs=pairs), output_path(out, "histograms"), overwrite)
    _write_channels(histogram_channel_lines(hist), out, overwrite)
    return hist


def run_all_time_histogram_job(spark: SparkSession, folder: str, out: str, overwrite: bool = False) -> DataFrame:
    """Write ``(hour,count)`` snapshot lines and publish ``hour , count`` on ``query1_4ever``."""
    friendships = land_feed(spark, folder, "friendship", out, overwrite)
    snaps = store_table(marker_snapshots(friendships), output_path(out, "snapshots"), overwrite)
    write_text(snaps.select(snapshot_text().alias("line")), output_path(out, "text"), overwrite=overwrite)
    lines = snaps.select(F.lit(ALL_TIME_CHANNEL).alias("channel"), snapshot_message().alias("line"), "marker_delivery_id")
    messages = as_messages(lines, keys=("channel", "marker_delivery_id"))
    publish_results(messages, output_path(out, "channels"), overwrite=overwrite)
    return snaps


def run_top_posts_job(
    spark: SparkSession, folder: str, out: str, overwrite: bool = False, ties: str = TIES_KEEP
) -> DataFrame:
    """Write and publish the three post-ranking channels."""
    comments = land_feed(spark, folder, "comment", out, overwrite)
    ranked = store_table(post_rankings_by_channel(comments, ties=ties), output_path(out, "rankings"), overwrite)
    _write_channels(ranking_channel_lines(ranked, "post_id", "comments"), out, overwrite)
    return ranked


def run_top_users_job(
    spark: SparkSession, folder: str, out: str, overwrite: bool = False, ties: str = TIES_KEEP
) -> DataFrame:
    """Write and publish the three user-ranking channels."""
    feeds = [land_feed(spark, folder, feed, out, overwrite) for feed in ("friendship", "post", "comment")]
    ranked = store_table(user_rankings_by_channel(*feeds, ties=ties), output_path(out, "rankings"), overwrite)
    _write_channels(ranking_channel_lines(ranked, "user_id", "score"), out, overwrite)
    return ranked


def run_all_channels_report(spark: SparkSession, folder: str, out: str, overwrite: bool = False) -> DataFrame:
    """Write and publish the lines of all nine channels: ``channel, line``."""
    friendships, posts, comments = (
        land_feed(spark, folder, feed, out, overwrite) for feed in ("friendship", "post", "comment")
    )
    snapshots = marker_snapshots(friendships).select(
        F.lit(ALL_TIME_CHANNEL).alias("channel"), snapshot_message().alias("line"), "marker_delivery_id"
    )
    windowed = windowed_channel_lines(friendships, posts, comments)
    lines = store_table(
        snapshots.unionByName(windowed, allowMissingColumns=True), output_path(out, "lines"), overwrite
    )
    write_text_per_channel(lines, output_path(out, "text"), overwrite=overwrite)
    messages = as_messages(lines, keys=("channel", "line", "marker_delivery_id"))
    publish_results(messages, output_path(out, "channels"), overwrite=overwrite)
    return lines.select("channel", "line")


def run_result_store_job(spark: SparkSession, folder: str, out: str, overwrite: bool = False) -> DataFrame:
    """Store documents per subscribed channel and quarantine malformed messages; returns the documents."""
    use_utc(spark)
    messages = read_results(spark, folder)
    write_documents(to_documents(messages), output_path(out, "documents"), overwrite)
    store_table(malformed_messages(messages), output_path(out, "malformed"), overwrite)
    return read_documents(spark, output_path(out, "documents"))


# ---------------------------------------------------------------------------
# Entry points of (spark, folder).


def feed_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per queue of a run that lands all three queues."""
    return run_feed_ingest_job(spark, folder, new_run_folder(spark, "feed_ingest"))


def friendship_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and weekly hour-of-day histograms, tagged with their channel."""
    return run_friendship_histogram_job(spark, folder, new_run_folder(spark, "friendship_histogram"))


def all_time_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """A cumulative per-slot friendship count on every control marker."""
    return run_all_time_histogram_job(spark, folder, new_run_folder(spark, "all_time_histogram"))


def top_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly, daily and weekly top-10 posts, tagged with their channel."""
    return run_top_posts_job(spark, folder, new_run_folder(spark, "top_posts"))


def top_users_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly, daily and weekly top-10 users, tagged with their channel."""
    return run_top_users_job(spark, folder, new_run_folder(spark, "top_users"))


def all_channels_report(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines of all nine output channels: ``channel, line``."""
    return run_all_channels_report(spark, folder, new_run_folder(spark, "all_channels"))


def result_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents ``delivery_id, channel, Start, Values`` from the subscribed result channels."""
    return run_result_store_job(spark, folder, new_run_folder(spark, "result_store"))


def _label(line: str) -> F.Column:
    """The window label of a channel line: its text before the first comma, without trailing blanks."""
    return F.rtrim(F.substring_index(F.col(line), ",", 1))


def _normalized(text: str) -> F.Column:
    """A message body without trailing spaces, carriage returns or line feeds."""
    return F.regexp_replace(F.col(text), r"[ \r\n]+\z", "")


def channel_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check each windowed channel's published messages against the lines the jobs compute.

    One row per channel and window label found on either side:
    ``channel, window_label, messages`` (published deliveries with that
    label), ``status``: ``match`` when a published body equals the computed
    line (trailing blanks and line ends ignored), ``differs`` when messages
    exist but none equals it, ``not_published`` when the window was computed
    but never published, ``not_computed`` when a message names a window the
    jobs do not produce.  Only the eight subscribed channels are compared.
    Both sides are counted per exact text before they meet, so a message
    published very often is one row.
    """
    use_utc(spark)
    friendships = cut_lineage(accepted_feed(spark, folder, "friendship"))
    comments = cut_lineage(accepted_feed(spark, folder, "comment").drop("comment", "user_name"))
    lines = windowed_channel_lines(friendships, accepted_feed(spark, folder, "post"), comments)
    computed = lines.select(
        "channel",
        _label("line").alias("window_label"),
        F.col("line").alias("body"),
        F.lit(0).alias("messages"),
        F.lit(1).alias("computed"),
    )
    published = (
        read_results(spark, folder)
        .where(is_subscribed("channel") & F.col("body").isNotNull())
        .select(
            "channel",
            _label("body").alias("window_label"),
            _normalized("body").alias("body"),
            F.lit(1).alias("messages"),
            F.lit(0).alias("computed"),
        )
    )
    bodies = published.unionByName(computed).groupBy("channel", "window_label", "body").agg(
        F.sum("messages").alias("messages"), F.sum("computed").alias("computed")
    )
    return (
        bodies.groupBy("channel", "window_label")
        .agg(
            F.sum("messages").alias("messages"),
            F.count_if((F.col("messages") > 0) & (F.col("computed") > 0)).alias("equal"),
            F.sum("computed").alias("computed"),
        )
        .select(
            "channel",
            "window_label",
            "messages",
            F.when(F.col("computed") == 0, F.lit("not_computed"))
            .when(F.col("messages") == 0, F.lit("not_published"))
            .when(F.col("equal") > 0, F.lit("match"))
            .otherwise(F.lit("differs"))
            .alias("status"),
        )
    )


def channel_message_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per result channel: deliveries, documents, malformed messages and repeats."""
    use_utc(spark)
    return channel_summary(read_results(spark, folder))
