"""What users do right now: notifications for authors, and who is online.

Both streams keep only what later lines can still change.  Rows more than the watermark delay behind
their queue may be dropped; all others count, whatever order they arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from socialstream.operators.activity import KIND_COMMENT, KIND_FRIENDSHIP, KIND_POST, direct_comments, union_activity
from socialstream.operators.friendships import friendships_only
from socialstream.streaming.io import start
from socialstream.streaming.jobs import DEFAULT_DELAY, accepted_rows, quarantine

NOTIFICATION = ["author_id", "post_id", "comment_id", "commenter_id", "comment_ts"]


def author_notifications_stream(
    post_lines: DataFrame,
    comment_lines: DataFrame,
    out: str,
    checkpoint: str,
    within: str = "24 hours",
    delay: str = DEFAULT_DELAY,
    trigger: dict | None = None,
    splits: int = 4,
) -> list[StreamingQuery]:
    """Tell authors when somebody else comments on their post soon after its posting.

    Writes ``author_id, post_id, comment_id, commenter_id, comment_ts`` to ``out/notifications``, each
    combination once.  Posts and comments wait for each other in the state until the time range rules
    a match out.  The comments of one post are spread over ``splits`` groups, and every post is
    copied to all of them, so a hot post does not fill one task.  These copies are most of the state.
    """
    posts = accepted_rows(post_lines, "post").select(
        F.col("ts").alias("post_ts"), "post_id", F.col("user_id").alias("author_id"), F.explode(F.sequence(F.lit(0), F.lit(splits - 1))).alias("split")
    ).withWatermark("post_ts", delay)
    comments = direct_comments(accepted_rows(comment_lines, "comment")).select(
        F.col("ts").alias("comment_ts"), F.col("post_id").alias("commented"), "comment_id", F.col("user_id").alias("commenter_id"),
        F.pmod(F.xxhash64("comment_id"), F.lit(splits)).cast("int").alias("comment_split"),
    ).withWatermark("comment_ts", delay)
    matches = comments.join(posts, F.expr(f"""
        post_id = commented AND split = comment_split AND author_id <> commenter_id
        AND comment_ts >= post_ts AND comment_ts <= post_ts + INTERVAL {within}"""))
    notifications = matches.select(*NOTIFICATION).dropDuplicates(NOTIFICATION)
    return [
        *quarantine(post_lines, "post", out, checkpoint, trigger),
        *quarantine(comment_lines, "comment", out, checkpoint, trigger),
        start(notifications, checkpoint, "notifications", trigger=trigger, path=f"{out}/notifications"),
    ]


def user_sessions_stream(
    friendship_lines: DataFrame,
    post_lines: DataFrame,
    comment_lines: DataFrame,
    out: str,
    checkpoint: str,
    gap_seconds: int = 1800,
    delay: str = DEFAULT_DELAY,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Write each finished session once to ``out/sessions``.

    ``user_id, session_start, session_end, friendships, posts, comments``.  Neighbouring lines of a user
    at most ``gap_seconds`` apart belong together; a late line that bridges a gap merges two open
    sessions.  :func:`online_users` counts users per minute.
    """
    acting = lambda rows, kind, user: rows.select("ts", F.col(user).alias("user_id"), F.lit(kind).alias("kind")).withWatermark("ts", delay)
    actions = union_activity(
        acting(friendships_only(accepted_rows(friendship_lines, "friendship")), KIND_FRIENDSHIP, "user_id_1"),
        acting(accepted_rows(post_lines, "post"), KIND_POST, "user_id"),
        acting(accepted_rows(comment_lines, "comment"), KIND_COMMENT, "user_id"),
    )
    # A session window ends before its gap does, and event times are whole seconds.
    window = F.session_window("ts", f"{gap_seconds * 1000 + 500} milliseconds")
    count = lambda kind, name: F.count_if(F.col("kind") == kind).alias(name)
    sessions = actions.groupBy(window.alias("session"), "user_id").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        count(KIND_FRIENDSHIP, "friendships"), count(KIND_POST, "posts"), count(KIND_COMMENT, "comments"),
    ).drop("session")
    queues = (("friendship", friendship_lines), ("post", post_lines), ("comment", comment_lines))
    return [
        *(query for queue, lines in queues for query in quarantine(lines, queue, out, checkpoint, trigger)),
        start(sessions, checkpoint, "sessions", trigger=trigger, path=f"{out}/sessions"),
    ]


def online_users(spark: SparkSession, out: str) -> DataFrame:
    """Users online in each minute of the finished sessions below ``out``: ``minute_start, online_users``.

    Two sessions of one user never share a minute, since a longer silence lies between them.
    """
    minute = lambda ts: F.date_trunc("minute", ts)
    minutes = F.explode(F.sequence(minute("session_start"), minute("session_end"), F.expr("INTERVAL 1 MINUTE")))
    return spark.read.parquet(f"{out}/sessions").select(minutes.alias("minute_start")).groupBy("minute_start").agg(F.count(F.lit(1)).alias("online_users"))
