"""Text forms of the results, as published on the output channels.

A histogram line is ``<yyyy-MM-dd> , <count>_<hour> , ...`` in ascending hour
order with zero hours omitted; a ranking line is
``<yyyy-MM-ddTHH:mm:ss> , <id> , <score> , ...`` in rank order.  The entries
of one line are bounded (24 hours, ``k`` ranks), so collecting them per
window never gathers an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialstream.operators.windows import window_label

DATE_PATTERN = "yyyy-MM-dd"
DATETIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"
SEPARATOR = " , "


def histogram_lines(hist: DataFrame, keys: Iterable[str] = ()) -> DataFrame:
    """One line per window of an hour-slot histogram: ``*keys, window_start, line``."""
    keys = list(keys)
    entries = F.sort_array(F.collect_list(F.struct("hour_slot", "friendships")))
    cells = F.transform(
        entries,
        lambda e: F.concat(
            F.lit(SEPARATOR), e["friendships"].cast("string"), F.lit("_"), e["hour_slot"].cast("string")
        ),
    )
    return (
        hist.where(F.col("friendships") > 0)
        .groupBy(*keys, "window_start")
        .agg(cells.alias("cells"))
        .select(
            *keys,
            "window_start",
            F.concat(window_label("window_start", DATE_PATTERN), F.array_join("cells", "")).alias("line"),
        )
    )


def ranking_lines(ranked: DataFrame, id_col: str, score_col: str, keys: Iterable[str] = ()) -> DataFrame:
    """One line per window of a top-k ranking: ``*keys, window_start, line``."""
    keys = list(keys)
    entries = F.sort_array(F.collect_list(F.struct("rank", id_col, score_col)))
    cells = F.transform(
        entries,
        lambda e: F.concat(
            F.lit(SEPARATOR), e[id_col].cast("string"), F.lit(SEPARATOR), e[score_col].cast("string")
        ),
    )
    return (
        ranked.groupBy(*keys, "window_start")
        .agg(cells.alias("cells"))
        .select(
            *keys,
            "window_start",
            F.concat(window_label("window_start", DATETIME_PATTERN), F.array_join("cells", "")).alias("line"),
        )
    )


def snapshot_text(hour: str = "hour_slot", count: str = "friendships") -> "F.Column":
    """Written form of an all-time count: ``(hour,count)``."""
    return F.concat(F.lit("("), F.col(hour).cast("string"), F.lit(","), F.col(count).cast("string"), F.lit(")"))


def snapshot_message(hour: str = "hour_slot", count: str = "friendships") -> "F.Column":
    """Published form of an all-time count: ``hour , count`` (splits at the comma)."""
    return F.concat(F.col(hour).cast("string"), F.lit(SEPARATOR), F.col(count).cast("string"))
