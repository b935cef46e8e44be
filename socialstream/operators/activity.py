"""Projections of comments and of user activity.

Direct comments name a post; replies name a comment and count toward no
post.  User activity is one row per action: the first user of a friendship,
the author of a post, the author of a comment (direct or reply).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialstream.operators.friendships import friendships_only

KIND_FRIENDSHIP = "friendship"
KIND_POST = "post"
KIND_COMMENT = "comment"


def direct_comments(comments: DataFrame) -> DataFrame:
    """Comments made on a post: ``delivery_id, ts, comment_id, user_id, post_id``."""
    return comments.where(F.col("comment_replied").isNull()).select(
        "delivery_id", "ts", "comment_id", "user_id", F.col("post_commented").alias("post_id")
    )


def replies(comments: DataFrame) -> DataFrame:
    """Comments answering another comment."""
    return comments.where(F.col("post_commented").isNull())


def union_activity(*frames: DataFrame) -> DataFrame:
    """Bag union by column name."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def user_actions(friendships: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Who did what: ``kind, delivery_id, ts, user_id`` for every activity line.

    A friendship scores for its first user only; markers are left out.
    """
    return union_activity(
        friendships_only(friendships).select(
            F.lit(KIND_FRIENDSHIP).alias("kind"), "delivery_id", "ts", F.col("user_id_1").alias("user_id")
        ),
        posts.select(F.lit(KIND_POST).alias("kind"), "delivery_id", "ts", "user_id"),
        comments.select(F.lit(KIND_COMMENT).alias("kind"), "delivery_id", "ts", "user_id"),
    )


def actions_of(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """``user_actions`` over a mapping with keys ``friendship``, ``post``, ``comment``."""
    return user_actions(feeds[KIND_FRIENDSHIP], feeds[KIND_POST], feeds[KIND_COMMENT])
