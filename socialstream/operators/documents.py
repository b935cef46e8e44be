"""Result messages as two-field documents.

A result line such as ``2026-01-08T10:00:00 , 42 , 7`` is stored as a
document split at its first comma: ``Start`` is the text before the comma
(trailing space kept) and ``Values`` the text from the second character
after it.  Only messages of the subscribed channels become documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The eight channels the document store subscribes to (exact, case-sensitive).
SUBSCRIBED_CHANNELS = [
    "query1_24h",
    "query1_7d",
    "query2_1h",
    "query2_1d",
    "query2_1w",
    "query3_1h",
    "query3_1d",
    "query3_1w",
]


def is_subscribed(channel: Column | str = "channel") -> Column:
    c = F.col(channel) if isinstance(channel, str) else channel
    return F.coalesce(c.isin(*SUBSCRIBED_CHANNELS), F.lit(False))


def is_document(body: Column | str = "body") -> Column:
    """True when the body has a comma that is not its last character."""
    b = F.col(body) if isinstance(body, str) else body
    comma = F.instr(b, ",")
    return F.coalesce((comma > 0) & (comma < F.length(b)), F.lit(False))


def document_fields(body: Column | str = "body") -> tuple[Column, Column]:
    """``Start`` and ``Values`` of a body."""
    b = F.col(body) if isinstance(body, str) else body
    comma = F.instr(b, ",")
    start = F.substring_index(b, ",", 1)
    values = F.substring(b, comma + 2, F.length(b))
    return start, values


def to_documents(messages: DataFrame) -> DataFrame:
    """Documents ``delivery_id, channel, Start, Values`` from result messages."""
    start, values = document_fields("body")
    return messages.where(is_subscribed("channel") & is_document("body")).select(
        "delivery_id", "channel", start.alias("Start"), values.alias("Values")
    )


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages on subscribed channels that make no document (for quarantine)."""
    return messages.where(is_subscribed("channel") & ~is_document("body"))


def channel_summary(messages: DataFrame) -> DataFrame:
    """Per channel: deliveries, documents, malformed and repeated messages.

    Messages are first grouped by exact ``(channel, body)`` (map-side partial
    counts absorb hot messages); all deliveries of one group are alike, so
    the per-channel figures follow from the group counts.  A null body
    repeats nothing.
    """
    groups = messages.groupBy("channel", "body").agg(F.count(F.lit(1)).alias("n"))
    doc = is_subscribed("channel") & is_document("body")
    return groups.groupBy("channel").agg(
        F.sum("n").alias("deliveries"),
        F.sum(F.when(doc, F.col("n")).otherwise(0)).alias("documents"),
        F.sum(F.when(is_subscribed("channel") & ~doc, F.col("n")).otherwise(0)).alias("malformed"),
        F.sum(F.when(F.col("body").isNotNull(), F.col("n") - 1).otherwise(0)).alias("repeats"),
    ).select(
        "channel",
        *[F.col(c).cast("long").alias(c) for c in ("deliveries", "documents", "malformed", "repeats")],
    )
