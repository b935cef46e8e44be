"""Load and ingest the captured tables of a data folder.

Every query entry point takes ``(spark, folder)``: the folder holds the
captured tables as ``<table>.parquet``.  Entry points pin the session to UTC
(see :mod:`socialstream.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialstream.operators.ingest import COLUMNS, ingest, outcomes
from socialstream.session import use_utc
from socialstream.sinks.files import output_path, store_table
from socialstream.sources.feeds import read_feed


def accepted_feed(spark: SparkSession, folder: str, feed: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Accepted typed rows of one input queue (``extra`` raw columns kept, e.g. ``received_at``)."""
    use_utc(spark)
    return ingest(read_feed(spark, folder, feed), feed, extra)


def land_feed(spark: SparkSession, folder: str, feed: str, out: str, overwrite: bool = False) -> DataFrame:
    """Parse a queue once into the table ``out/<feed>`` and return its accepted rows, read from there.

    The table is partitioned by ``outcome``: ``accepted`` holds the typed
    rows, ``rejected`` is the quarantine with the raw line and the reason.
    """
    use_utc(spark)
    rows = outcomes(read_feed(spark, folder, feed), feed)
    landed = store_table(rows, output_path(out, feed), overwrite, partition_by=["outcome"])
    return landed.where(F.col("outcome") == "accepted").select(*COLUMNS[feed], "received_at")


def friendships(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return accepted_feed(spark, folder, "friendship", extra)


def posts(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return accepted_feed(spark, folder, "post", extra)


def comments(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return accepted_feed(spark, folder, "comment", extra)
