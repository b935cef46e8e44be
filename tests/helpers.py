"""Shared helpers: build raw delivery tables from hand-written lines, compare results."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)


def deliveries(spark, lines, start_id=1, received=None):
    """A raw queue table ``delivery_id, received_at, line`` from lines (None allowed).

    Arrival times are one second apart unless ``received`` gives them.
    """
    rows = []
    for i, line in enumerate(lines):
        at = received[i] if received is not None else T0 + dt.timedelta(seconds=i)
        rows.append((start_id + i, at, line))
    return spark.createDataFrame(rows, "delivery_id bigint, received_at timestamp, line string")


def write_tables(spark, folder, **tables):
    """Save frames as ``<name>.parquet`` in ``folder`` (a test data folder)."""
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def norm(v):
    try:
        if v is None or pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item") and not hasattr(v, "to_pydatetime"):
        v = v.item()
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def rows_of(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def duck_rows(con, sql, columns):
    frame = con.execute(sql).fetchdf()
    assert list(frame.columns) == list(columns), (list(frame.columns), list(columns))
    return sorted((tuple(norm(v) for v in r) for r in frame[list(columns)].itertuples(index=False)), key=repr)


def land(spark, df, landing, index):
    """Drop one slice of deliveries into a landing folder as one Parquet file.

    Modification times follow ``index`` so a file stream reads slices in order.
    """
    import glob
    import tempfile

    os.makedirs(os.path.dirname(landing), exist_ok=True)
    staged = tempfile.mkdtemp(prefix="slice-", dir=os.path.dirname(landing))
    df.coalesce(1).sortWithinPartitions("received_at", "delivery_id").write.mode("overwrite").parquet(staged + "/s")
    os.makedirs(landing, exist_ok=True)
    (part,) = glob.glob(os.path.join(staged, "s", "part-*.parquet"))
    target = os.path.join(landing, f"slice-{index:05d}.parquet")
    os.link(part, target)
    os.utime(target, (1_000_000 + index, 1_000_000 + index))
    return target
