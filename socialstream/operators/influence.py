"""Influence of users: PageRank over the answers they get.

Every answer is an edge from its writer to the author answered; several answers between the same
two count as often.  A user's influence is a small equal share plus what flows in from
those who answered them, each passing on 85 % of their own in equal parts.  The influence
of users who answered nobody goes to everyone.

The scores are a sum of ever smaller steps.  If in one round no user's step exceeds ``p`` times
their step before, the same holds in all later rounds, because a step is a positive combination
of the steps before it; what is still missing is then at most ``step * p / (1 - p)``.  The
smallest ratio bounds it from below.  The loop ends when the two bounds of every user, and so the
unknown exact score between them, are close enough; there is no limit on rounds.  Where the
ratios never settle, the total that is missing, which shrinks by 15 % a round, ends it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialstream.session import cut_lineage


def text_authors(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """``kind, text_id, target``: the author of every post and comment, which is the user of its first delivery."""
    first = lambda rows, kind, key: rows.groupBy(F.lit(kind).alias("kind"), F.col(key).alias("text_id")).agg(F.min_by("user_id", "delivery_id").alias("target"))
    return cut_lineage(first(posts, "post", "post_id").unionByName(first(comments, "comment", "comment_id")))


def with_answered_text(comments: DataFrame) -> DataFrame:
    """Add ``kind, text_id``: the post or comment that each comment answers."""
    direct = F.col("comment_replied").isNull()
    return comments.select(
        "*", F.when(direct, "post").otherwise("comment").alias("kind"), F.when(direct, F.col("post_commented")).otherwise(F.col("comment_replied")).alias("text_id")
    )


def answer_edges(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """``source, target, answers`` between different users, from accepted rows; answers to unknown texts are left out."""
    authors = text_authors(posts, comments)
    answers = with_answered_text(comments).groupBy("kind", "text_id", F.col("user_id").alias("source")).agg(F.count(F.lit(1)).alias("answers"))
    known = answers.join(authors, ["kind", "text_id"]).where("source != target")
    return known.groupBy("source", "target").agg(F.sum("answers").alias("answers"))


def influence(edges: DataFrame, passed_on: float = 0.85, tolerance: float = 0.002) -> DataFrame:
    """``user_id, influence, answers`` of every user in ``source, target, answers`` edges.

    Each score is within ``tolerance`` (relative) of the exact solution.
    """
    edges = cut_lineage(edges)
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("source").alias("user_id"), F.col("answers").alias("sent"), F.lit(0).cast("long").alias("received")),
        F.struct(F.col("target").alias("user_id"), F.lit(0).cast("long").alias("sent"), F.col("answers").alias("received")),
    )))
    users = cut_lineage(ends.groupBy("user_id").agg(F.sum("sent").alias("sent"), F.sum("received").alias("received")))
    total = users.count()
    start = (1 - passed_on) / max(total, 1)
    state = cut_lineage(users.withColumns({"score": F.lit(start), "step": F.lit(start), "ratio": F.lit(None).cast("double")}))

    rest = F.sum("step") * passed_on / (1 - passed_on)  # all steps still to come add up to this
    idle = F.sum(F.when(F.col("sent") == 0, F.col("step")))
    while total:
        most, least, missing, spread = state.agg(F.max("ratio"), F.min("ratio"), rest, idle).first()
        settled = most is not None and most < 1
        above = F.least(F.col("step") * (most / (1 - most)), F.lit(missing)) if settled else F.lit(missing)
        below = F.col("step") * (least / (1 - least)) if settled else F.lit(0.0)
        bounds = state.withColumns({"above": F.greatest(above, below), "below": below})
        if bounds.agg(F.max((F.col("above") - F.col("below")) / (F.col("score") + F.col("below")))).first()[0] <= 2 * tolerance:
            state = bounds.withColumn("score", F.col("score") + (F.col("above") + F.col("below")) / 2)
            break
        # Merge joins: a broadcast would send the scores through the driver in every round.
        shares = state.where("sent > 0").select(F.col("user_id").alias("source"), (F.col("step") / F.col("sent")).alias("share"))
        flow = edges.join(shares.hint("merge"), "source")
        flow = flow.groupBy(F.col("target").alias("user_id")).agg(F.sum(F.col("share") * F.col("answers")).alias("flow"))
        step = passed_on * (F.coalesce("flow", F.lit(0.0)) + (spread or 0.0) / total)
        state = cut_lineage(state.join(flow.hint("merge"), "user_id", "left").withColumn("next", step).select(
            "user_id", "sent", "received", (F.col("score") + F.col("next")).alias("score"), F.col("next").alias("step"),
            F.when(F.col("step") > 0, F.col("next") / F.col("step")).when(F.col("next") > 0, float("inf")).alias("ratio"),
        ))
    return state.select("user_id", F.col("score").alias("influence"), F.col("received").alias("answers"))
