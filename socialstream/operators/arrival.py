"""Running values in arrival order, as a distributed prefix scan.

A running value over a whole queue in arrival order would put the queue in
one task.  Instead the rows are range-partitioned on the full order key
(which ends in the unique delivery number, so partitions stay balanced even
when a third of the rows share one arrival time) and checkpointed, which
fixes each row's partition index.  Then:

1. a per-partition total (one row per partition and key: a table
   thousands of times smaller than the input) gives, by a running value
   over partitions, the contribution of all earlier partitions;
2. a window within each partition adds the earlier rows of the same
   partition.

Both steps see bounded groups whatever the skew of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialstream.session import cut_lineage


def range_parts(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> tuple[DataFrame, int]:
    """``df`` range-partitioned by ``order`` with its partition index as ``_part``, checkpointed.

    Without an explicit count there are as many range partitions as the
    input has splits, and at least one per core of the cluster, so a range
    partition is never larger than an input split of the wider raw rows,
    however large the input grows.  Returns the frame and the count.
    """
    spark = df.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions())
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    return cut_lineage(ranged), n


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, 3 and so on without gaps within ``keys``, in ascending ``order``, nulls first.

    Rows with equal order columns are numbered in any order.  ``keys`` have few distinct values.  The rows,
    which may be wide, are shuffled once: ids given in sorted partitions count on from the first of each key.  The result's
    partitions follow each other in the order of ``keys`` and ``order``.
    """
    keys = list(keys)
    n = partitions or max(df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions())
    ranged = df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
    ranged = cut_lineage(ranged.withColumns({"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}))
    previous = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = counts.select(
        *(F.col(key).alias(f"_of_{key}") for key in keys), F.col("_part").alias("_of_part"), (F.coalesce(F.sum("_n").over(previous), F.lit(0)) - F.col("_first") + 1).alias("_offset")
    )
    same = F.col("_part") == F.col("_of_part")
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"_of_{key}"))
    return ranged.join(F.broadcast(earlier), same).select(*df.columns, (F.col("_id") + F.col("_offset")).alias(name))


def max_before(
    df: DataFrame,
    value: str,
    name: str,
    keys: Sequence[str] = (),
    arrival: str = "received_at",
    tiebreak: str = "delivery_id",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = max of ``value`` over the rows of the same ``keys`` that
    arrived strictly earlier (order ``arrival, tiebreak``); null for the first.
    """
    keys = list(keys)
    ranged, _ = range_parts(df, [*keys, arrival, tiebreak], partitions)

    per_part = ranged.groupBy(*keys, "_part").agg(F.max(value).alias("_part_max"))
    previous = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier_parts = per_part.select(*keys, "_part", F.max("_part_max").over(previous).alias("_earlier"))

    in_part = Window.partitionBy(*keys, "_part").orderBy(arrival, tiebreak).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_local", F.max(value).over(in_part))
        .join(earlier_parts, [*keys, "_part"], "left")
        .withColumn(name, F.greatest("_earlier", "_local"))
        .drop("_part", "_earlier", "_local")
    )
