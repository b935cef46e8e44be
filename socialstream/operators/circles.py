"""How closely knit friends are: triangles, clustering and core numbers.

All take the distinct pairs of different friends (:func:`friend_pairs`).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialstream.operators.friendships import friendship_pairs
from socialstream.session import cut_lineage


def friend_pairs(friendships: DataFrame) -> DataFrame:
    """Distinct pairs ``user_lo, user_hi`` of different users."""
    return friendship_pairs(friendships).where("user_lo < user_hi").select("user_lo", "user_hi").distinct()


def _both_ways(pairs: DataFrame) -> DataFrame:
    ends = (("user_lo", "user_hi"), ("user_hi", "user_lo"))
    return pairs.select(F.inline(F.array(*(F.struct(F.col(a).alias("user_id"), F.col(b).alias("friend_id")) for a, b in ends))))


def friendship_clustering(pairs: DataFrame) -> DataFrame:
    """``user_id, friends, triangles, clustering``: how many of a user's friends are friends with each other.

    Each pair points from the user with fewer friends to the one with more, and a triangle is found
    from its first user.  Nobody points to more than the square root of twice the number of pairs,
    so a user with very many friends gives no large join.
    """
    pairs = cut_lineage(pairs)
    friends = cut_lineage(_both_ways(pairs).groupBy("user_id").agg(F.count(F.lit(1)).alias("friends")))
    degree = lambda end: friends.select(F.col("user_id").alias(end), F.struct("friends", "user_id").alias(f"{end}_rank"))
    ranked = pairs.join(degree("user_lo"), "user_lo").join(degree("user_hi"), "user_hi")
    up = F.col("user_lo_rank") < F.col("user_hi_rank")
    arrows = cut_lineage(ranked.select(F.when(up, F.col("user_lo")).otherwise(F.col("user_hi")).alias("first"), F.when(up, F.col("user_hi")).otherwise(F.col("user_lo")).alias("other")))
    wedges = arrows.withColumnRenamed("other", "user_lo").join(arrows.withColumnRenamed("other", "user_hi"), "first").where("user_lo < user_hi")
    corners = wedges.join(pairs, ["user_lo", "user_hi"]).select(F.explode(F.array("first", "user_lo", "user_hi")).alias("user_id"))
    triangles = corners.groupBy("user_id").agg(F.count(F.lit(1)).alias("triangles"))
    possible = F.col("friends") * (F.col("friends") - 1) / 2
    return friends.join(triangles, "user_id", "left").select(
        "user_id", "friends", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    ).withColumn("clustering", F.when(F.col("friends") > 1, F.col("triangles") / F.when(F.col("friends") > 1, possible)))


def friendship_cores(pairs: DataFrame) -> DataFrame:
    """``user_id, core_number``: the largest k such that the user has k friends in a group where everyone has.

    Starts from the number of friends and lowers each user's number to the largest h for which h
    friends have at least h, until nothing changes (Lu, Zhou, Zhang and Stanley, "The H-index of a
    network node", 2016).  Friends are counted per number first, so nobody's friends are
    sorted one by one.
    """
    spark = pairs.sparkSession
    friends = cut_lineage(_both_ways(pairs))
    cores = cut_lineage(friends.groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("core_number")))
    # Kept where their friend's number will arrive, so that a round sends each friendship once, as a number.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    friends = friends.repartition(parts, "friend_id").persist(StorageLevel.MEMORY_AND_DISK)
    changed = friends.count() > 0  # fills it, as only then its place is known to later joins
    while changed:
        numbers = friends.join(cores.withColumnRenamed("user_id", "friend_id"), "friend_id").select("user_id", "core_number")
        # Dealt by user alone, all steps below find a user's numbers in one place.
        counts = numbers.repartition(parts, "user_id").groupBy("user_id", "core_number").agg(F.count(F.lit(1)).alias("n"))
        as_many = F.sum("n").over(Window.partitionBy("user_id").orderBy(F.desc("core_number")))
        lowered = counts.withColumn("h", F.least("core_number", as_many)).groupBy("user_id").agg(F.max("h").cast("int").alias("h"))
        cores = cut_lineage(cores.join(lowered, "user_id").select("user_id", F.least("core_number", "h").alias("core_number"), (F.col("h") < F.col("core_number")).alias("lower")))
        changed = not cores.where("lower").isEmpty()
        cores = cores.drop("lower")
    friends.unpersist()
    return cores
