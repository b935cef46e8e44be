"""Data-quality and entity queries: orphans, early comments, profiles, latest versions.

Joins here are equi-joins between a large side (comment lines) and a side
with one row per key (post or comment ids).  A hot post is a skewed key on
the large side only.  The other side is checkpointed: adaptive execution splits a
skewed key only where neither side of the join is itself grouped by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialstream.operators.activity import direct_comments, replies
from socialstream.operators.profiles import activity_profile, name_variants
from socialstream.plans import inputs
from socialstream.session import cut_lineage, new_run_folder
from socialstream.sinks.merged_tables import CURRENT_POSTS, USER_DIRECTORY, merge_batch, read_merged


def orphan_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Direct comments naming a post that no accepted post line carries."""
    known = cut_lineage(inputs.posts(spark, folder).select(F.col("post_id").alias("post_commented")).distinct())
    return (
        inputs.comments(spark, folder)
        .where(F.col("comment_replied").isNull())
        .join(known, "post_commented", "left_anti")
        .select("delivery_id", "comment_id", "post_commented")
    )


def dangling_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Replies whose parent comment no accepted comment line carries.

    The comment queue feeds both sides of the anti join, so its narrow
    accepted rows are parsed once and checkpointed.
    """
    comments = cut_lineage(
        inputs.comments(spark, folder).select("delivery_id", "comment_id", "comment_replied", "post_commented")
    )
    known = cut_lineage(comments.select(F.col("comment_id").alias("comment_replied")).distinct())
    return replies(comments).join(known, "comment_replied", "left_anti").select(
        "delivery_id", "comment_id", "comment_replied"
    )


def comments_before_post(spark: SparkSession, folder: str) -> DataFrame:
    """Direct comments whose event time precedes the first line of their post."""
    first_seen = cut_lineage(inputs.posts(spark, folder).groupBy("post_id").agg(F.min("ts").alias("post_ts")))
    return (
        direct_comments(inputs.comments(spark, folder))
        .join(first_seen, "post_id", "inner")
        .where(F.col("ts") < F.col("post_ts"))
        .select("delivery_id", "comment_id", "post_id", F.col("ts").alias("comment_ts"), "post_ts")
    )


def user_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's whole activity across the three queues."""
    return activity_profile(
        inputs.friendships(spark, folder), inputs.posts(spark, folder), inputs.comments(spark, folder)
    )


def user_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose display name is written in more than one way."""
    return name_variants(inputs.posts(spark, folder), inputs.comments(spark, folder))


def current_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every post, merged into a stored table: its latest line and the number of versions."""
    table = new_run_folder(spark, "current_posts")
    posts = inputs.posts(spark, folder, extra=("received_at",))
    merge_batch(posts.withColumn("versions", F.lit(1)), CURRENT_POSTS, table, 0)
    return read_merged(spark, CURRENT_POSTS, table).select("post_id", "ts", "user_id", "post", "user_name", "versions")


def user_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's latest display name, its time and their lines, merged into a stored table."""
    table = new_run_folder(spark, "user_directory")
    columns = ["user_id", "user_name", "ts", "received_at", "delivery_id", F.lit(1).alias("lines")]
    for batch_id, feed in enumerate((inputs.posts, inputs.comments)):
        merge_batch(feed(spark, folder, ("received_at",)).select(*columns), USER_DIRECTORY, table, batch_id)
    return read_merged(spark, USER_DIRECTORY, table).select("user_id", "user_name", F.col("ts").alias("name_ts"), "lines")
