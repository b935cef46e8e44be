"""Parse captured deliveries into typed rows, with quarantine of bad lines.

Each ``parse_*`` function keeps every delivery and adds the typed fields plus
a ``reason`` column: null for an accepted line, a short label otherwise.
``accepted`` and ``rejected`` split that frame, so accepted plus rejected rows
always equal the input.  The same functions work on batch and streaming
frames, since they are pure projections.

Wire layouts (fields by position, no header in the protocol):

- friendship: ``ts|user_id_1|user_id_2``; ``-1|-1`` is a control marker
- post: ``ts|post_id|user_id|post|user_name``
- comment: ``ts|comment_id|user_id|comment|user_name|comment_replied|post_commented``;
  a direct comment leaves ``comment_replied`` empty, a reply leaves
  ``post_commented`` empty (the trailing separator may be missing).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialstream.functions.fields import (
    MARKER_ID,
    event_time,
    field,
    parse_id,
    split_fields,
    strip_carriage_return,
)

# Typed columns of the accepted rows of each queue, in output order.
FRIENDSHIP_COLUMNS = ["delivery_id", "ts", "user_id_1", "user_id_2", "is_marker"]
POST_COLUMNS = ["delivery_id", "ts", "post_id", "user_id", "post", "user_name"]
COMMENT_COLUMNS = [
    "delivery_id",
    "ts",
    "comment_id",
    "user_id",
    "comment",
    "user_name",
    "comment_replied",
    "post_commented",
]
REJECT_COLUMNS = ["delivery_id", "line", "reason"]


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Label of the first failing check, null when all pass."""
    expr = None
    for failed, label in checks:
        expr = F.when(failed, F.lit(label)) if expr is None else expr.when(failed, F.lit(label))
    return expr


def _split(raw: DataFrame, line_col: str, ids: dict[str, int]) -> DataFrame:
    """Split each line once and type its time and id fields once.

    Parsing happens in stacked projections that each refer to the columns of
    the one below, so the split and every field conversion run once per row;
    a single expression tree would repeat them at every use.
    """
    fields = raw.select("*", split_fields(line_col).alias("_fields"))
    return fields.select(
        "*",
        F.size("_fields").alias("_n"),
        event_time(field("_fields", 0)).alias("ts"),
        *[parse_id(field("_fields", i)).alias(name) for name, i in ids.items()],
    )


def parse_friendships(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Friendship deliveries with typed fields and a rejection ``reason``.

    Accepted: exactly 3 fields, a valid time, then two valid ids or the
    ``-1|-1`` control marker.  Ids are kept in written order.
    """
    split = _split(raw, line_col, {"_a": 1, "_b": 2}).withColumn(
        "_marker", (field("_fields", 1) == F.lit(MARKER_ID)) & (field("_fields", 2) == F.lit(MARKER_ID))
    )
    marker = F.coalesce(F.col("_marker"), F.lit(False))
    reason = _first_failure(
        [
            (F.col(line_col).isNull(), "null line"),
            (F.col("_n") != 3, "field count"),
            (F.col("ts").isNull(), "bad time"),
            (~marker & (F.col("_a").isNull() | F.col("_b").isNull()), "bad id"),
        ]
    )
    minus_one = F.lit(-1).cast("long")
    return split.select(
        *raw.columns,
        "ts",
        F.when(marker, minus_one).otherwise(F.col("_a")).alias("user_id_1"),
        F.when(marker, minus_one).otherwise(F.col("_b")).alias("user_id_2"),
        marker.alias("is_marker"),
        reason.alias("reason"),
    )


def parse_posts(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Post deliveries with typed fields and a rejection ``reason``.

    Accepted: exactly 5 fields, a valid time, valid post and user ids; post
    text and user name are kept exactly as written.
    """
    split = _split(raw, line_col, {"post_id": 1, "user_id": 2})
    reason = _first_failure(
        [
            (F.col(line_col).isNull(), "null line"),
            (F.col("_n") != 5, "field count"),
            (F.col("ts").isNull(), "bad time"),
            (F.col("post_id").isNull() | F.col("user_id").isNull(), "bad id"),
        ]
    )
    return split.select(
        *raw.columns,
        "ts",
        "post_id",
        "user_id",
        field("_fields", 3).alias("post"),
        field("_fields", 4).alias("user_name"),
        reason.alias("reason"),
    )


def parse_comments(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Comment deliveries with typed fields and a rejection ``reason``.

    Accepted: a valid time, comment id and user id, and exactly one parent:
    7 fields with field 6 empty and field 7 a valid id (a direct comment on
    post field 7), or 6 fields with field 6 a valid id (a reply to comment
    field 6).  Both or no parent, or a ``|`` in the text that shifts the
    fields, is rejected.
    """
    split = _split(raw, line_col, {"comment_id": 1, "user_id": 2, "_parent": 5, "_post": 6})
    n = F.col("_n")
    direct = (n == 7) & (field("_fields", 5) == F.lit("")) & F.col("_post").isNotNull()
    reply = (n == 6) & F.col("_parent").isNotNull()
    split = split.select("*", F.coalesce(direct, F.lit(False)).alias("_direct"), F.coalesce(reply, F.lit(False)).alias("_reply"))
    reason = _first_failure(
        [
            (F.col(line_col).isNull(), "null line"),
            (~n.isin(6, 7), "field count"),
            (F.col("ts").isNull(), "bad time"),
            (F.col("comment_id").isNull() | F.col("user_id").isNull(), "bad id"),
            (~(F.col("_direct") | F.col("_reply")), "parent"),
        ]
    )
    return split.select(
        *raw.columns,
        "ts",
        "comment_id",
        "user_id",
        field("_fields", 3).alias("comment"),
        field("_fields", 4).alias("user_name"),
        F.when(F.col("_reply"), F.col("_parent")).alias("comment_replied"),
        F.when(F.col("_direct"), F.col("_post")).alias("post_commented"),
        reason.alias("reason"),
    )


PARSERS = {
    "friendship": parse_friendships,
    "post": parse_posts,
    "comment": parse_comments,
}
COLUMNS = {
    "friendship": FRIENDSHIP_COLUMNS,
    "post": POST_COLUMNS,
    "comment": COMMENT_COLUMNS,
}


def _keep(parsed: DataFrame, columns: list[str], accepted_rows: bool) -> DataFrame:
    """Rows whose ``reason`` is null (or not), produced by a generator.

    A plain filter on ``reason`` would be pushed below the parsing
    projections with every column reference replaced by its full
    expression, so each row would be split again many times.  Emitting the
    kept rows from ``inline`` makes every typed column a generator output,
    so neither this selection nor later filters on typed columns can be
    pushed under the parse.  The price is that ``delivery_id`` is read even
    when unused.
    """
    keep = (lambda r: r["reason"].isNull()) if accepted_rows else (lambda r: r["reason"].isNotNull())
    carried = columns if "reason" in columns else [*columns, "reason"]
    rows = F.filter(F.array(F.struct(*carried)), keep)
    return parsed.select(F.inline(rows)).select(*columns)


def accepted(parsed: DataFrame, columns: list[str], extra: list[str] | tuple = ()) -> DataFrame:
    """Accepted rows of a parsed frame, with the typed ``columns`` (plus ``extra``)."""
    return _keep(parsed, [*columns, *extra], True)


def rejected(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    """Rejected deliveries: ``delivery_id, line, reason`` with the line unchanged."""
    out = _keep(parsed, ["delivery_id", line_col, "reason"], False)
    return out.select("delivery_id", F.col(line_col).alias("line"), "reason")


def outcomes(raw: DataFrame, feed: str) -> DataFrame:
    """Every delivery of a queue once, tagged with its ``outcome``: ``accepted`` or ``rejected``.

    Accepted rows carry the queue's typed columns, rejected rows the raw
    ``line`` and a ``reason``; both keep ``delivery_id`` and ``received_at``.
    """
    ok = F.col("reason").isNull()
    return PARSERS[feed](raw).select(
        *COLUMNS[feed],
        "received_at",
        F.when(~ok, F.col("line")).alias("line"),
        "reason",
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
    )


def ingest(raw: DataFrame, feed: str, extra: list[str] | tuple = ()) -> DataFrame:
    """Accepted typed rows of one queue's deliveries (``extra`` raw columns kept)."""
    return accepted(PARSERS[feed](raw), COLUMNS[feed], extra)


def event_times(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Event time of every delivery, null where the time field is invalid.

    The time field is the text before the first ``|`` after one trailing
    carriage return is dropped (the whole line when there is none).
    """
    return raw.select("delivery_id", event_time(F.substring_index(strip_carriage_return(line_col), "|", 1)).alias("ts"))
