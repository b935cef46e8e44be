"""Stream sources and exactly-once batch writers.

Captured queues arrive as Parquet files landing in a folder; each file is a
slice of deliveries in arrival order.  Results written from
``foreachBatch`` go to a partition named after the batch id and replace
only that partition, so a batch replayed after a failure rewrites the same
output instead of adding to it.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Layout of a captured input queue and of the result channels.
FEED_SCHEMA = "delivery_id bigint, received_at timestamp, line string"
RESULT_SCHEMA = "delivery_id bigint, received_at timestamp, channel string, body string"


@dataclass(frozen=True)
class Format:
    """A Spark data source or sink by name, with its options."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)


PARQUET, JSON = Format("parquet"), Format("json")


def read_stream(
    spark: SparkSession, path: str, schema: str = FEED_SCHEMA, files_per_trigger: int | None = 1, fmt: Format = PARQUET
) -> DataFrame:
    """Stream the files landing in ``path`` (oldest first, a few per micro-batch, or with None all that have landed)."""
    limit = {} if files_per_trigger is None else {"maxFilesPerTrigger": files_per_trigger}
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .options(**limit, **fmt.options)
        .format(fmt.name)
        .load(path)
    )


def read_text_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream plain text files landing in ``path`` as lines (``value``), no header handling."""
    return spark.readStream.option("maxFilesPerTrigger", files_per_trigger).text(path)


def read_published(spark: SparkSession, path: str, files_per_trigger: int = 100, fmt: Format = JSON) -> DataFrame:
    """Stream the messages that jobs publish below ``path``, one folder per channel.

    A batch that a job repeats after a stop replaces its files.  Its messages then come again
    with the same delivery numbers, and files that are gone are passed over.
    """
    return (
        spark.readStream.schema(f"{RESULT_SCHEMA}, batch_id bigint")
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("ignoreMissingFiles", "true")
        .options(**fmt.options)
        .format(fmt.name)
        .load(path)
        .drop("batch_id")
    )


def write_batch(
    df: DataFrame,
    path: str,
    batch_id: int,
    partition_by: Iterable[str] = (),
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing only that batch's output."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .format(fmt)
        .options(**(options or {}))
        .save(path)
    )


def start(
    df: DataFrame,
    checkpoint: str,
    name: str,
    *,
    output_mode: str = "append",
    trigger: dict | None = None,
    foreach_batch=None,
    path: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    partition_by: Iterable[str] = (),
) -> StreamingQuery:
    """Start a streaming query with its own checkpoint folder ``checkpoint/name``."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", os.path.join(checkpoint, name))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    partition_by = list(partition_by)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.format(fmt).options(**(options or {})).start(path)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for every query to finish (for runs with an ``availableNow`` trigger)."""
    for q in queries:
        q.awaitTermination()
