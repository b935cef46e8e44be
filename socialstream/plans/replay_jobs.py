"""Jobs over the order of events: corrections of windows that closed too early, and clean replays.

``run_*`` functions write everything below an output folder; the functions of ``(spark, folder)``
run the same job into a fresh folder on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialstream.operators.activity import union_activity
from socialstream.operators.arrival import number_rows
from socialstream.operators.corrections import late_histograms, late_rankings, with_latest_before
from socialstream.operators.documents import to_documents
from socialstream.operators.friendships import friendship_pairs, friendships_only
from socialstream.plans import inputs
from socialstream.plans.jobs import HISTOGRAM_CHANNELS, POST_CHANNELS, USER_CHANNELS
from socialstream.session import new_run_folder
from socialstream.sinks.document_store import replace_documents
from socialstream.sinks.files import as_messages, output_path, publish_results, store_table, write_text
from socialstream.sources.feeds import FEED_TABLES


def late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """``channel, window_start, late_rows, published_line, final_line`` of every window that late rows change."""
    arrived = ("received_at",)
    friendships = with_latest_before(friendships_only(inputs.friendships(spark, folder, arrived)).withColumn("sender", F.col("user_id_1")))
    posts = with_latest_before(inputs.posts(spark, folder, arrived).select("delivery_id", "received_at", "ts", "user_id"))
    comments = with_latest_before(
        inputs.comments(spark, folder, arrived).select("delivery_id", "received_at", "ts", "user_id", "post_commented")
    )
    acting = lambda rows, column: rows.select("ts", "latest", F.col(column).alias("id"))
    actions = union_activity(acting(friendships, "sender"), acting(posts, "user_id"), acting(comments, "user_id"))
    return union_activity(
        late_histograms(friendship_pairs(friendships, extra=("latest",)), HISTOGRAM_CHANNELS),
        late_rankings(acting(comments.where("post_commented is not null"), "post_commented"), POST_CHANNELS),
        late_rankings(actions, USER_CHANNELS),
    )


def run_late_corrections_job(spark: SparkSession, folder: str, out: str, overwrite: bool = False, store: str | None = None) -> DataFrame:
    """Publish the corrected lines and put their documents into ``store`` (by default ``out``).

    A window's document is replaced if the store has it and added if not.
    """
    corrections = store_table(late_corrections(spark, folder), output_path(out, "corrections"), overwrite)
    messages = as_messages(corrections.select("channel", F.col("final_line").alias("line")))
    publish_results(messages, output_path(out, "channels"), overwrite=overwrite)
    replace_documents(to_documents(messages), store or out)
    return corrections


def replay_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted line once, numbered in event-time order: ``feed, position, delivery_id, line``."""
    lines = union_activity(*(
        inputs.accepted_feed(spark, folder, feed, ("line",)).select(F.lit(feed).alias("feed"), "ts", "delivery_id", "line") for feed in FEED_TABLES
    ))
    first = lines.groupBy("feed", "ts", "line").agg(F.min("delivery_id").alias("delivery_id"))
    return number_rows(first, ["feed"], ["ts", "delivery_id"], "position").select("feed", "position", "delivery_id", "line")


def run_replay_dataset_job(spark: SparkSession, folder: str, out: str, overwrite: bool = False) -> DataFrame:
    """Write the replay table and one text dataset per queue whose files, by name, hold the lines in order.

    :func:`socialstream.sources.feeds.read_in_order` reads a dataset back with its positions.
    """
    numbered = replay_dataset(spark, folder)
    replay = store_table(numbered, output_path(out, "replay"), overwrite, partition_by=["feed"])
    for feed in FEED_TABLES:
        # Numbered rows lie in partitions that follow each other in position order.
        ordered = numbered.where(F.col("feed") == feed).sortWithinPartitions("position")
        write_text(ordered, output_path(out, f"text/{feed}"), overwrite=overwrite, line_end="\n")
    return replay


def late_corrections_job(spark: SparkSession, folder: str) -> DataFrame:
    """Windows published without their late rows, with the published and the corrected line."""
    return run_late_corrections_job(spark, folder, new_run_folder(spark, "late_corrections"))


def replay_dataset_job(spark: SparkSession, folder: str) -> DataFrame:
    """The captured queues as a clean dataset: every accepted line once, in event-time order."""
    return run_replay_dataset_job(spark, folder, new_run_folder(spark, "replay_dataset"))
