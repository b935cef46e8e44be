"""Tumbling event-time windows and the counts computed over them.

Batch jobs compute window starts with epoch arithmetic (one projection,
inside whole-stage codegen); streaming jobs use ``F.window`` so the
watermark can close windows.  Both align windows to 1970-01-01 00:00 UTC, so
weeks start on Thursday.

Several window lengths can be computed in one pass: ``with_windows`` tags
each row with one ``(grain, window_start)`` per length, and a single
aggregation keyed by ``grain`` then replaces one scan and one shuffle per
length.  Map-side partial aggregation collapses the extra rows before the
exchange.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialstream.functions.fields import window_start

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

# Window lengths of the three result channels of each job, in seconds.
GRAINS = {"1 hour": HOUR, "1 day": DAY, "7 days": WEEK}


def with_window(df: DataFrame, seconds: int, ts_col: str = "ts") -> DataFrame:
    """Add ``window_start`` of the tumbling window of ``seconds`` holding ``ts_col``."""
    return df.withColumn("window_start", window_start(F.col(ts_col), seconds))


def with_windows(df: DataFrame, grains: Mapping[str, int], ts_col: str = "ts") -> DataFrame:
    """One row per input row and window length: adds ``grain`` and ``window_start``."""
    tags = F.array(
        *[
            F.struct(F.lit(label).alias("grain"), window_start(F.col(ts_col), seconds).alias("window_start"))
            for label, seconds in grains.items()
        ]
    )
    return df.select("*", F.inline(tags))


def count_per_window(
    df: DataFrame,
    keys: Iterable[str],
    seconds: int,
    name: str = "n",
    ts_col: str = "ts",
) -> DataFrame:
    """Rows per window and key: ``window_start, *keys, name``."""
    keys = list(keys)
    return (
        with_window(df.select(ts_col, *keys), seconds, ts_col)
        .groupBy("window_start", *keys)
        .agg(F.count(F.lit(1)).alias(name))
    )


def count_per_windows(
    df: DataFrame,
    keys: Iterable[str],
    grains: Mapping[str, int],
    name: str = "n",
    ts_col: str = "ts",
) -> DataFrame:
    """Rows per window length, window and key in one aggregation: ``grain, window_start, *keys, name``."""
    keys = list(keys)
    return (
        with_windows(df.select(ts_col, *keys), grains, ts_col)
        .groupBy("grain", "window_start", *keys)
        .agg(F.count(F.lit(1)).alias(name))
    )


def sum_counts(df: DataFrame, keys: Iterable[str], value: str, name: str) -> DataFrame:
    """Add up partial counts per key (the merge of per-stream counts)."""
    return df.groupBy(*keys).agg(F.sum(value).cast("long").alias(name))


def window_label(ts: Column | str, pattern: str) -> Column:
    """Render a window start as text (``yyyy-MM-dd`` or ``yyyy-MM-dd'T'HH:mm:ss``).

    ``date_format`` renders in the session time zone, which jobs pin to UTC.
    """
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, pattern)
