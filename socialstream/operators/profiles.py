"""Per-entity summaries: latest versions, user profiles and name variants.

All of them are single aggregations keyed by the entity id, so map-side
partial aggregation absorbs hot users; none sorts a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialstream.operators.activity import union_activity

# Order that decides the latest line: event time, then arrival, then delivery number.
LATEST_ORDER = ["ts", "received_at", "delivery_id"]


def latest_versions(
    rows: DataFrame,
    key: str,
    values: Sequence[str],
    order: Sequence[str] = LATEST_ORDER,
    count_name: str = "versions",
) -> DataFrame:
    """One row per ``key``: the ``values`` of its latest row by ``order``, plus the row count.

    ``max`` over a struct that starts with the ordering columns picks the
    latest row; it aggregates partially on the map side, unlike a window.
    The ordering columns are kept, so results can be merged again later.
    """
    latest = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values]))
    return rows.groupBy(key).agg(latest.alias("_latest"), F.count(F.lit(1)).alias(count_name)).select(
        key, *[F.col(f"_latest.{c}").alias(c) for c in (*order, *values)], count_name
    )


def merge_latest(
    stored: DataFrame,
    updates: DataFrame,
    key: str,
    values: Sequence[str],
    order: Sequence[str] = LATEST_ORDER,
    count_name: str = "versions",
) -> DataFrame:
    """Upsert: merge a batch's latest versions into a stored table of them.

    Both sides hold ``key, *order, *values, count_name``.  Latest wins by
    ``order`` and counts add up, so the result does not depend on how the
    lines were split into batches or in which order the batches came.
    """
    cols = [key, *order, *values, count_name]
    both = stored.select(*cols).unionByName(updates.select(*cols))
    latest = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values]))
    return both.groupBy(key).agg(latest.alias("_latest"), F.sum(count_name).cast("long").alias(count_name)).select(
        key, *[F.col(f"_latest.{c}").alias(c) for c in (*order, *values)], count_name
    )


def activity_profile(friendships: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per user: friendships started and received, posts, direct comments, replies, first and last ts."""

    def part(df: DataFrame, user: str, **flags: Column) -> DataFrame:
        names = ["started", "received", "posts", "direct", "replies"]
        return df.select(
            F.col(user).alias("user_id"),
            "ts",
            *[(flags[n] if n in flags else F.lit(0)).cast("long").alias(n) for n in names],
        )

    f = friendships.where(~F.col("is_marker"))
    direct = F.col("comment_replied").isNull()
    # Both users of a friendship line come from one scan: the line is
    # exploded into a "started" row and a "received" row.
    roles = F.explode(
        F.array(
            F.struct(F.col("user_id_1").alias("user_id"), F.lit(1).alias("started"), F.lit(0).alias("received")),
            F.struct(F.col("user_id_2").alias("user_id"), F.lit(0).alias("started"), F.lit(1).alias("received")),
        )
    )
    friend_rows = f.select("ts", roles.alias("r")).select(
        F.col("r.user_id").alias("user_id"),
        "ts",
        F.col("r.started").cast("long").alias("started"),
        F.col("r.received").cast("long").alias("received"),
        *[F.lit(0).cast("long").alias(n) for n in ("posts", "direct", "replies")],
    )
    rows = union_activity(
        friend_rows,
        part(posts, "user_id", posts=F.lit(1)),
        part(comments, "user_id", direct=direct.cast("long"), replies=(~direct).cast("long")),
    )
    return rows.groupBy("user_id").agg(
        F.sum("started").alias("friendships_started"),
        F.sum("received").alias("friendships_received"),
        F.sum("posts").alias("posts"),
        F.sum("direct").alias("direct_comments"),
        F.sum("replies").alias("replies"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def folded_name(name: Column | str) -> Column:
    """A display name with white space runs collapsed to one space, trimmed and lower-cased."""
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


def name_variants(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Users whose display name is written more than one way: ``user_id, names, folded``.

    Distinct (user, name) pairs come first, so the per-user count sees each
    spelling once however active the user is.
    """
    spellings = union_activity(
        posts.select("user_id", "user_name"), comments.select("user_id", "user_name")
    ).distinct()
    return (
        spellings.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("names"), F.count_distinct(folded_name("user_name")).alias("folded"))
        .where(F.col("names") > 1)
    )
