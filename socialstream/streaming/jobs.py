"""Streaming forms of the jobs.

Every job takes streaming frames of raw deliveries (``delivery_id,
received_at, line``), an output folder and a checkpoint folder, starts its
queries and returns them.  Ingest is the same projection as in batch; bad
lines go to a quarantine query.  Event time comes with a watermark
(48 hours by default) on each input before any union, so with several
inputs the slowest one holds windows open.

Windowed results are emitted once, when a window is final.  The state store
holds one row per open window and tells when the watermark has passed it;
what the window counts lies in a table beside the checkpoint, which grows by
one part per batch.  ``foreachBatch`` counts, ranks and writes the windows
that closed in that batch, so a line costs no lookup in the state.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from socialstream.functions.fields import hour_slot, window_start
from socialstream.operators import ingest as ing
from socialstream.operators.activity import direct_comments, union_activity
from socialstream.operators.documents import malformed_messages, to_documents
from socialstream.operators.friendships import PAIRS_CANONICAL, count_by_slot, friendship_pairs, friendships_only
from socialstream.operators.ranking import TIES_KEEP, top_k_per_window
from socialstream.operators.render import histogram_lines, ranking_lines, snapshot_message
from socialstream.operators.windows import DAY
from socialstream.plans.jobs import ALL_TIME_CHANNEL, HISTOGRAM_CHANNELS, POST_CHANNELS, USER_CHANNELS
from socialstream.sinks.files import as_messages
from socialstream.sinks.merged_tables import (
    CURRENT_POSTS,
    DAILY_COUNTS,
    USER_DIRECTORY,
    MergedTable,
    merge_batch,
    read_merged,
)
from socialstream.streaming.io import JSON, Format, start, write_batch

DEFAULT_DELAY = "48 hours"


def _is_raw(frame: DataFrame) -> bool:
    """Raw deliveries carry the message ``line``; typed rows from :func:`ingest_stream` do not."""
    return "line" in frame.columns


def quarantine(lines: DataFrame, feed: str, out: str, checkpoint: str, trigger: dict | None) -> list[StreamingQuery]:
    """A query writing rejected lines, for raw input only (typed input was quarantined upstream)."""
    if not _is_raw(lines):
        return []
    rejects = ing.rejected(ing.PARSERS[feed](lines)).withColumn("feed", F.lit(feed))
    return [start(rejects, checkpoint, f"rejects_{feed}", trigger=trigger, path=os.path.join(out, "rejects", feed))]


def accepted_rows(lines: DataFrame, feed: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Accepted typed rows of raw deliveries, or typed rows passed through."""
    if _is_raw(lines):
        return ing.ingest(lines, feed, extra)
    return lines.select(*ing.COLUMNS[feed], *extra)


def ingest_stream(lines: DataFrame, feed: str, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse one queue's deliveries once into ``out/<feed>/outcome=accepted|rejected``.

    Accepted rows keep their typed columns and ``received_at``; rejected rows
    keep ``delivery_id``, the raw ``line`` and a ``reason``.  A single file
    sink writes both, exactly once across restarts, so every landing file is
    read once; later jobs consume :func:`read_ingested` as a stream.
    """
    rows = ing.outcomes(lines, feed)
    return start(rows, checkpoint, f"ingest_{feed}", trigger=trigger, path=os.path.join(out, feed), partition_by=["outcome"])


def read_ingested(spark, out: str, feed: str) -> DataFrame:
    """Stream of typed accepted rows written by :func:`ingest_stream` (``received_at`` included).

    A micro-batch takes all that was ingested since the last one.  The files of one ingest batch are written
    side by side, in no order; taken one by one, a later file's rows could make an earlier one's late.

    Reads the whole table, because its log of committed files lies at the top: a file that a batch
    left behind when it was stopped is not in the log and never counts.
    """
    types = {
        "delivery_id": "bigint", "ts": "timestamp", "user_id_1": "bigint", "user_id_2": "bigint",
        "is_marker": "boolean", "post_id": "bigint", "user_id": "bigint", "post": "string", "user_name": "string",
        "comment_id": "bigint", "comment": "string", "comment_replied": "bigint", "post_commented": "bigint",
    }
    cols = [*ing.COLUMNS[feed], "received_at"]
    schema = ", ".join(f"`{c}` {types.get(c, 'timestamp')}" for c in cols)
    return (
        spark.readStream.schema(f"{schema}, outcome string")
        .parquet(os.path.join(out, feed))
        .where("outcome = 'accepted'")
        .drop("outcome")
    )


def _lines_and_closed_windows(events: DataFrame, keys: list[str], channels: Mapping[str, int], ts: str) -> DataFrame:
    """Every event as ``slot, *keys``, and a row ``channel, slot`` for each window the watermark has passed.

    A slot is the longest time span that divides all window lengths.
    """
    lines = events.select(F.lit(None).cast("string").alias("channel"), window_start(ts, math.gcd(*channels.values())).alias("slot"), *keys)
    no_keys = [F.lit(None).cast(lines.schema[key].dataType).alias(key) for key in keys]
    closed = [
        events.groupBy(F.window(ts, f"{seconds} seconds").alias("w"))
        .agg(F.count(F.lit(1)))
        .select(F.lit(channel).alias("channel"), F.col("w.start").alias("slot"), *no_keys)
        for channel, seconds in channels.items()
    ]
    return union_activity(lines, *closed)


def _counts_of_closed(batch: DataFrame, batch_id: int, table: str, keys: list[str], channels: Mapping[str, int], name: str) -> DataFrame:
    """Add the batch's lines to ``table`` and count those of the windows that closed: ``channel, window_start, *keys, name``.

    The table has a folder per period of the longest window, so only the periods of closed windows are read.
    """
    period = F.floor(F.unix_seconds("slot") / max(channels.values())).alias("period")
    write_batch(batch.where("channel IS NULL").select("slot", *keys, period), table, batch_id, ["period"])
    closed = batch.where("channel IS NOT NULL")
    periods = [row.period for row in closed.select(period).distinct().collect()]
    if not periods:
        return closed.select("channel", F.col("slot").alias("window_start"), *keys, F.lit(0).cast("long").alias(name))
    lines = batch.sparkSession.read.option("basePath", table).parquet(*[f"{table}/period={number}" for number in periods])
    windows = F.array(*[
        F.struct(F.lit(channel).alias("channel"), window_start("slot", seconds).alias("window_start")) for channel, seconds in channels.items()
    ])
    return (
        lines.where(F.col("batch_id") <= batch_id)
        .select(*keys, F.inline(windows))
        .join(F.broadcast(closed.select("channel", F.col("slot").alias("window_start"))), ["channel", "window_start"], "left_semi")
        .groupBy("channel", "window_start", *keys)
        .agg(F.count(F.lit(1)).alias(name))
    )


def start_windowed_counts(
    events: DataFrame,
    keys: list[str],
    channels: Mapping[str, int],
    name: str,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    query: str,
    trigger: dict | None = None,
    ts: str = "ts",
) -> StreamingQuery:
    """Count events per channel window and key, and call ``write(counts, batch_id)`` with the windows that closed.

    Each window comes once, whole, in the batch in which the watermark passes its end.  Lines that come
    after that count only for longer windows that are still open.  A batch repeated after a stop replaces
    its own part of the table of lines.
    """
    table = os.path.join(checkpoint, f"{query}_lines")

    def count(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write(_counts_of_closed(batch, batch_id, table, keys, channels, name), batch_id)
        finally:
            batch.unpersist()

    return start(_lines_and_closed_windows(events, keys, channels, ts), checkpoint, query, trigger=trigger, foreach_batch=count)


def _write_channels(lines: DataFrame, out: str, batch_id: int, messages: Format) -> None:
    """Write a batch's ``channel, line`` rows as text and publish them to the channel outputs."""
    text = lines.select("channel", F.col("line").alias("value"))
    write_batch(text, os.path.join(out, "text"), batch_id, ["channel"], "text")
    write_batch(as_messages(lines), os.path.join(out, "channels"), batch_id, ["channel"], messages.name, messages.options)


def _ranking_writer(out: str, id_col: str, score_col: str, k: int, ties: str, messages: Format):
    def write(closed: DataFrame, batch_id: int) -> None:
        ranked = top_k_per_window(
            closed, id_col, score_col, k=k, ties=ties, partition=("channel", "window_start")
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(ranked, os.path.join(out, "rankings"), batch_id)
            _write_channels(ranking_lines(ranked, id_col, score_col, keys=("channel",)), out, batch_id, messages)
        finally:
            ranked.unpersist()

    return write


def top_posts_stream(
    comment_lines: DataFrame,
    out: str,
    checkpoint: str,
    delay: str = DEFAULT_DELAY,
    k: int = 10,
    trigger: dict | None = None,
    ties: str = TIES_KEEP,
    messages: Format = JSON,
) -> list[StreamingQuery]:
    """Hourly, daily and weekly top-k posts by direct comments, emitted as windows close."""
    direct = direct_comments(accepted_rows(comment_lines, "comment")).select("ts", "post_id").withWatermark("ts", delay)
    write = _ranking_writer(out, "post_id", "comments", k, ties, messages)
    return [
        *quarantine(comment_lines, "comment", out, checkpoint, trigger),
        start_windowed_counts(direct, ["post_id"], POST_CHANNELS, "comments", write, checkpoint, "rankings", trigger),
    ]


def top_users_stream(
    friendship_lines: DataFrame,
    post_lines: DataFrame,
    comment_lines: DataFrame,
    out: str,
    checkpoint: str,
    delay: str = DEFAULT_DELAY,
    k: int = 10,
    trigger: dict | None = None,
    ties: str = TIES_KEEP,
    messages: Format = JSON,
) -> list[StreamingQuery]:
    """Hourly, daily and weekly top-k users over three input streams, emitted as windows close."""
    actions = union_activity(
        friendships_only(accepted_rows(friendship_lines, "friendship"))
        .select("ts", F.col("user_id_1").alias("user_id"))
        .withWatermark("ts", delay),
        accepted_rows(post_lines, "post").select("ts", "user_id").withWatermark("ts", delay),
        accepted_rows(comment_lines, "comment").select("ts", "user_id").withWatermark("ts", delay),
    )
    write = _ranking_writer(out, "user_id", "score", k, ties, messages)
    return [
        *quarantine(friendship_lines, "friendship", out, checkpoint, trigger),
        *quarantine(post_lines, "post", out, checkpoint, trigger),
        *quarantine(comment_lines, "comment", out, checkpoint, trigger),
        start_windowed_counts(actions, ["user_id"], USER_CHANNELS, "score", write, checkpoint, "rankings", trigger),
    ]


def friendship_histogram_stream(
    friendship_lines: DataFrame,
    out: str,
    checkpoint: str,
    delay: str = DEFAULT_DELAY,
    trigger: dict | None = None,
    pairs: str = PAIRS_CANONICAL,
    messages: Format = JSON,
) -> list[StreamingQuery]:
    """Daily and weekly hour-of-day histograms of distinct pairs, emitted as windows close.

    The lines of a closed window are counted per (slot, pair) first, so a
    pair counts once per slot.
    """
    formed = friendship_pairs(accepted_rows(friendship_lines, "friendship"), pairs).withWatermark("ts", delay)
    keys = ["hour_slot", "user_lo", "user_hi"]

    def write(closed: DataFrame, batch_id: int) -> None:
        hist = count_by_slot(closed, keys=("channel", "window_start")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(hist, os.path.join(out, "histograms"), batch_id)
            _write_channels(histogram_lines(hist, keys=("channel",)), out, batch_id, messages)
        finally:
            hist.unpersist()

    return [
        *quarantine(friendship_lines, "friendship", out, checkpoint, trigger),
        start_windowed_counts(formed, keys, HISTOGRAM_CHANNELS, "lines", write, checkpoint, "histograms", trigger),
    ]


def all_time_counts_stream(
    friendship_lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Distinct canonical pairs per hour slot since the stream began.

    Streaming deduplication (state kept for the whole stream; use the
    RocksDB state store at scale) emits each (slot, pair) once; each batch
    writes its per-slot count of new pairs, and the maintained table is the
    sum of those increments (:func:`read_all_time_counts`).
    """
    pairs = friendship_pairs(accepted_rows(friendship_lines, "friendship"), PAIRS_CANONICAL).select(
        "hour_slot", "user_lo", "user_hi"
    )
    fresh = pairs.dropDuplicates(["hour_slot", "user_lo", "user_hi"])

    def write(new_pairs: DataFrame, batch_id: int) -> None:
        increments = new_pairs.groupBy("hour_slot").agg(F.count(F.lit(1)).alias("friendships"))
        write_batch(increments, os.path.join(out, "increments"), batch_id)

    return [
        *quarantine(friendship_lines, "friendship", out, checkpoint, trigger),
        start(fresh, checkpoint, "counts", trigger=trigger, foreach_batch=write),
    ]


def read_all_time_counts(spark, out: str) -> DataFrame:
    """The maintained table of :func:`all_time_counts_stream`: ``hour_slot, friendships``."""
    return (
        spark.read.parquet(os.path.join(out, "increments"))
        .groupBy("hour_slot")
        .agg(F.sum("friendships").cast("long").alias("friendships"))
    )


SNAPSHOT_SCHEMA = "marker_delivery_id bigint, marker_ts timestamp, hour_slot int, friendships bigint"
SNAPSHOT_STATE = "lines bigint, pending string"


def all_time_histogram_stream(
    friendship_lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, splits: int = 16
) -> list[StreamingQuery]:
    """Running friendship counts per hour slot, snapshotted on each control marker.

    Counters live in the state store.  Each slot is split into ``splits``
    sub-groups by a hash of the delivery number, so a hot slot's lines are
    counted by ``splits`` tasks; every marker is copied to all sub-groups of
    its slot, each reports the lines it has seen, and the batch writer adds
    the parts up.  All parts of a marker are released in the same batch:
    a part waits until the arrival-time watermark passes the marker, and the
    watermark is shared.  The queue is consumed in arrival order; the watermark
    stays a second behind, so rows sharing an arrival time are never dropped.
    """
    def step(key, frames: Iterator[pd.DataFrame], state):
        # Per hour slot: count lines in arrival order and snapshot on markers.
        # A marker counts the lines that arrived no later than it, including
        # lines with the same arrival time that come in a later batch, so it
        # waits in the state until the arrival-time watermark passes it.
        # Defined inside so the task carries it by value.
        slot = int(key[0])
        if state.exists:
            lines, pending_text = state.get
            pending = json.loads(pending_text)
        else:
            lines, pending = 0, []
        if not state.hasTimedOut:
            chunks = list(frames)
            batch = pd.concat(chunks, ignore_index=True) if chunks else None
            if batch is not None and len(batch):
                line_times = np.sort(batch.loc[~batch["is_marker"], "received_us"].to_numpy())
                # Earlier batches arrived no later than this one, so their lines
                # count for every marker here; lines of this batch count when
                # they arrived no later than the marker (ties count).
                for marker in pending:
                    marker["n"] += int(np.searchsorted(line_times, marker["r"], side="right"))
                for row in batch.loc[batch["is_marker"]].itertuples(index=False):
                    upto = int(np.searchsorted(line_times, row.received_us, side="right"))
                    pending.append(
                        {"id": int(row.delivery_id), "ts": int(row.ts_us), "r": int(row.received_us), "n": int(lines) + upto}
                    )
                lines = int(lines) + len(line_times)
        watermark_us = state.getCurrentWatermarkMs() * 1000
        done = [m for m in pending if m["r"] < watermark_us]
        pending = [m for m in pending if m["r"] >= watermark_us]
        state.update((lines, json.dumps(pending)))
        if pending:
            # Fires once the watermark (ms) passes the earliest pending marker,
            # the same moment the test above would release it.
            state.setTimeoutTimestamp(min(m["r"] for m in pending) // 1000)
        if done:
            yield pd.DataFrame(
                {
                    "marker_delivery_id": [m["id"] for m in done],
                    "marker_ts": pd.to_datetime([m["ts"] for m in done], unit="us"),
                    "hour_slot": [slot] * len(done),
                    "friendships": [m["n"] for m in done],
                }
            )

    rows = accepted_rows(friendship_lines, "friendship", ("received_at",)).select(
        hour_slot("ts").alias("hour_slot"),
        "received_at",
        F.unix_micros("received_at").alias("received_us"),
        F.unix_micros("ts").alias("ts_us"),
        "delivery_id",
        "is_marker",
        F.explode(
            F.when(F.col("is_marker"), F.sequence(F.lit(0), F.lit(splits - 1))).otherwise(
                F.array(F.pmod(F.xxhash64("delivery_id"), F.lit(splits)).cast("int"))
            )
        ).alias("_split"),
    )
    parts = (
        rows.withWatermark("received_at", "1 second")
        .groupBy("hour_slot", "_split")
        .applyInPandasWithState(
            step, SNAPSHOT_SCHEMA, SNAPSHOT_STATE, "append", GroupStateTimeout.EventTimeTimeout
        )
    )

    def write(released: DataFrame, batch_id: int) -> None:
        batch = (
            released.groupBy("marker_delivery_id", "marker_ts", "hour_slot")
            .agg(F.sum("friendships").cast("long").alias("friendships"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            write_batch(batch, os.path.join(out, "snapshots"), batch_id)
            lines = batch.select(
                F.lit(ALL_TIME_CHANNEL).alias("channel"), snapshot_message().alias("line"), "marker_delivery_id"
            )
            messages = as_messages(lines, keys=("channel", "marker_delivery_id"))
            write_batch(messages, os.path.join(out, "channels"), batch_id, ["channel"], "json")
        finally:
            batch.unpersist()

    return [
        *quarantine(friendship_lines, "friendship", out, checkpoint, trigger),
        start(parts, checkpoint, "snapshots", trigger=trigger, foreach_batch=write),
    ]


def result_store_stream(
    result_messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, documents: Format = JSON
) -> list[StreamingQuery]:
    """Store result messages as documents, one collection per channel, as they arrive.

    The file sink records committed batches in its own log, so every
    delivery is stored exactly once across restarts.
    """
    return [
        start(
            to_documents(result_messages),
            checkpoint,
            "documents",
            trigger=trigger,
            path=os.path.join(out, "documents"),
            fmt=documents.name,
            options=documents.options,
            partition_by=["channel"],
        ),
        start(malformed_messages(result_messages), checkpoint, "malformed", trigger=trigger, path=os.path.join(out, "malformed")),
    ]


def stream_feed_lines(feeds: Mapping[str, DataFrame], out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land the deliveries of several queues as one table of lines tagged with their queue."""
    tagged = union_activity(
        *[lines.select(F.lit(feed).alias("feed"), "delivery_id", F.col("line").alias("value")) for feed, lines in feeds.items()]
    )
    return start(tagged, checkpoint, "lines", trigger=trigger, path=os.path.join(out, "lines"))


def _merge_stream(
    rows: DataFrame, kind: MergedTable, table: str, checkpoint: str, name: str, trigger: dict | None
) -> list[StreamingQuery]:
    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, kind, table, batch_id)

    return [start(rows, checkpoint, name, trigger=trigger, foreach_batch=write)]


def daily_counts_incremental(
    comment_lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Keep a stored table of daily direct-comment counts per post up to date.

    Each batch adds its own counts and no day is ever closed, so late lines
    still update their day.  The stream keeps no state.
    """
    direct = direct_comments(accepted_rows(comment_lines, "comment"))
    rows = direct.select(window_start("ts", DAY).alias("window_start"), "post_id", F.lit(1).alias("comments"))
    return _merge_stream(rows, DAILY_COUNTS, table, checkpoint, "daily_counts", trigger)


def read_daily_counts(spark, table: str) -> DataFrame:
    """The stored table of :func:`daily_counts_incremental`: ``window_start, post_id, comments``."""
    return read_merged(spark, DAILY_COUNTS, table)


def current_posts_stream(post_lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep a stored table with the current version of every post, keyed by post id.

    The latest accepted line by (ts, received_at, delivery_id) wins and
    versions add up, so the table does not depend on how lines were batched.
    """
    rows = accepted_rows(post_lines, "post", ("received_at",)).withColumn("versions", F.lit(1))
    return _merge_stream(rows, CURRENT_POSTS, table, checkpoint, "current_posts", trigger)


def read_current_posts(spark, table: str) -> DataFrame:
    """``post_id, ts, user_id, post, user_name, versions`` from :func:`current_posts_stream`'s table."""
    return read_merged(spark, CURRENT_POSTS, table).select("post_id", "ts", "user_id", "post", "user_name", "versions")


def user_directory_stream(post_lines: DataFrame, comment_lines: DataFrame, table: str, checkpoint: str,
                          trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep a stored table of every author's latest display name, keyed by user id."""
    cols = ["user_id", "user_name", "ts", "received_at", "delivery_id"]
    authored = union_activity(
        accepted_rows(post_lines, "post", ("received_at",)).select(*cols),
        accepted_rows(comment_lines, "comment", ("received_at",)).select(*cols),
    )
    return _merge_stream(authored.withColumn("lines", F.lit(1)), USER_DIRECTORY, table, checkpoint, "user_directory", trigger)


def read_user_directory(spark, table: str) -> DataFrame:
    """``user_id, user_name, name_ts, lines`` from :func:`user_directory_stream`'s table."""
    return read_merged(spark, USER_DIRECTORY, table).select("user_id", "user_name", F.col("ts").alias("name_ts"), "lines")
