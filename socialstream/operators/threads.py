"""Reply threads: trace every comment to the post that started its thread.

A comment's parent comes from its accepted delivery with the smallest
delivery number: a direct comment is the root of its post's thread at depth
0, a reply sits one level below its parent comment.

Roots are found by pointer jumping.  Every unresolved comment holds a
pointer to a comment further up its chain and the distance to it; each round
joins the unresolved comments with the state of their pointers' targets:

- a resolved target hands over its root and adds its depth;
- an unresolved target hands over its own pointer, doubling the jump;
- a missing target (a reply to a comment never seen) ends the chain.

So a chain of length ``d`` resolves in about ``log2(d)`` rounds whatever
``d`` is.  A round that resolves nothing proves the comments still pending
lie on reply loops, which have no root.  Each round's state is
checkpointed to the shared checkpoint folder, which cuts the lineage and
survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialstream.session import cut_lineage


def thread_parents(comments: DataFrame) -> DataFrame:
    """One row per comment id: ``comment_id, parent_comment, post_id`` from its first delivery."""
    return comments.groupBy("comment_id").agg(
        F.min_by("comment_replied", "delivery_id").alias("parent_comment"), F.min_by("post_commented", "delivery_id").alias("post_id")
    )


def resolve_roots(parents: DataFrame) -> DataFrame:
    """Root post and depth of every comment: ``comment_id, root_post_id, depth``.

    Both are null for a comment whose chain reaches an unknown comment or a
    loop.
    """
    state = cut_lineage(
        parents.select(
            F.col("comment_id").alias("id"),
            F.col("parent_comment").alias("ptr"),
            F.col("post_id").alias("root"),
            F.when(F.col("post_id").isNotNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        )
    )
    pending = state.where(F.col("ptr").isNotNull()).count()
    while pending:
        target = state.select(
            F.col("id").alias("t_id"), F.col("ptr").alias("t_ptr"), F.col("root").alias("t_root"),
            F.col("dist").alias("t_dist"),
        )
        settled = state.where(F.col("ptr").isNull())
        moving = state.where(F.col("ptr").isNotNull()).join(target, F.col("ptr") == F.col("t_id"), "left")
        stepped = moving.select(
            "id",
            F.col("t_ptr").alias("ptr"),
            F.col("t_root").alias("root"),
            F.when(F.col("t_root").isNotNull() | F.col("t_ptr").isNotNull(), F.col("dist") + F.col("t_dist"))
            .otherwise(F.col("dist"))
            .alias("dist"),
        )
        state = cut_lineage(settled.unionByName(stepped))
        still = state.where(F.col("ptr").isNotNull()).count()
        if still == pending:
            # Nothing resolved: every pending comment is on, or leads into, a loop.
            state = state.withColumn("ptr", F.lit(None).cast("long"))
            break
        pending = still
    return state.select(
        F.col("id").alias("comment_id"),
        F.col("root").alias("root_post_id"),
        F.when(F.col("root").isNotNull(), F.col("dist")).cast("int").alias("depth"),
    )


def thread_roots(comments: DataFrame) -> DataFrame:
    """Root post and depth of every distinct accepted comment id."""
    return resolve_roots(thread_parents(comments))


def thread_lines(comments: DataFrame, roots: DataFrame) -> DataFrame:
    """Accepted comment lines that have a root, with it: ``delivery_id, ts, user_id, post_id, depth``."""
    return comments.join(roots.where(F.col("root_post_id").isNotNull()), "comment_id", "inner").select(
        "delivery_id", "ts", "user_id", F.col("root_post_id").alias("post_id"), "depth"
    )
