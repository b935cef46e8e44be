"""What users missed while they were away.

A user's break and the answers in it meet by user and day, so an author with very many answers is
spread over days and no answer is compared with all of the author's breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialstream.operators.influence import text_authors, with_answered_text
from socialstream.session import cut_lineage


def return_digest(sessions: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """``user_id, away_from, back_at, answers, people`` per break with a missed answer.

    A break lies between two sessions of a user that follow each other.  Comments by others on the user's posts
    and comments are missed if they come after its start and not after its end.
    """
    in_order = Window.partitionBy("user_id").orderBy("session_start")
    breaks = sessions.select("user_id", F.col("session_end").alias("away_from"), F.lead("session_start").over(in_order).alias("back_at"))
    day = F.explode(F.sequence(F.to_date("away_from"), F.to_date("back_at"))).alias("day")
    breaks = cut_lineage(breaks.where("back_at is not null").select("*", day))

    written = with_answered_text(comments).select("kind", "text_id", "comment_id", "ts", F.col("user_id").alias("writer"))
    answers = written.join(text_authors(posts, comments), ["kind", "text_id"]).where("writer != target")
    answers = cut_lineage(answers.select(F.col("target").alias("user_id"), F.to_date("ts").alias("day"), "ts", "comment_id", "writer").distinct())
    missed = breaks.join(answers, ["user_id", "day"]).where("ts > away_from and ts <= back_at")
    return missed.groupBy("user_id", "away_from", "back_at").agg(
        F.count_distinct("comment_id").alias("answers"), F.count_distinct("writer").alias("people")
    )
