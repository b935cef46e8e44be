"""Post queries: direct comments, per-window counts and top-10 rankings.

"Which 10 posts get the most direct comments?" per hour (``query2_1h``), day
(``query2_1d``) and week (``query2_1w``).  Replies count toward no post here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from socialstream.operators.activity import direct_comments as direct_comments_of
from socialstream.operators.ranking import TIES_COLLAPSE, TIES_KEEP, top_k_per_window
from socialstream.operators.render import ranking_lines
from socialstream.operators.trending import trending_posts as trending_of
from socialstream.operators.windows import DAY, HOUR, WEEK, count_per_window
from socialstream.plans import inputs


def direct_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted comments made directly on a post, with the post they name."""
    return direct_comments_of(inputs.comments(spark, folder))


def post_comment_counts(spark: SparkSession, folder: str, seconds: int) -> DataFrame:
    """Direct comments per post and window: ``window_start, post_id, comments``."""
    return count_per_window(direct_comments(spark, folder), ["post_id"], seconds, name="comments")


def post_comment_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Direct comments per post in every hour."""
    return post_comment_counts(spark, folder, HOUR)


def post_comment_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Direct comments per post in every day."""
    return post_comment_counts(spark, folder, DAY)


def post_comment_counts_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Direct comments per post in every week (weeks start Thursday)."""
    return post_comment_counts(spark, folder, WEEK)


def top_posts(spark: SparkSession, folder: str, seconds: int, ties: str = TIES_KEEP, k: int = 10) -> DataFrame:
    """Top-k posts by direct comments per window: ``window_start, rank, post_id, comments``."""
    return top_k_per_window(post_comment_counts(spark, folder, seconds), "post_id", "comments", k=k, ties=ties)


def top_posts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 posts with the most direct comments in each hour (``query2_1h``)."""
    return top_posts(spark, folder, HOUR)


def top_posts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 posts with the most direct comments in each day (``query2_1d``)."""
    return top_posts(spark, folder, DAY)


def top_posts_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 posts with the most direct comments in each week (``query2_1w``)."""
    return top_posts(spark, folder, WEEK)


def top_posts_hourly_collapsed(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly ranking where tied counts collapse to the smallest post id."""
    return top_posts(spark, folder, HOUR, ties=TIES_COLLAPSE)


def top_posts_daily_collapsed(spark: SparkSession, folder: str) -> DataFrame:
    """Daily ranking where tied counts collapse to the smallest post id."""
    return top_posts(spark, folder, DAY, ties=TIES_COLLAPSE)


def ranking_lines_posts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly top-10 posts as one ranking text line per hour."""
    return ranking_lines(top_posts_hourly(spark, folder), "post_id", "comments")


def trending_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 posts trending at the end of each hour: comments lose half their weight every 6 hours."""
    return trending_of(direct_comments(spark, folder).select("ts", "post_id"))
