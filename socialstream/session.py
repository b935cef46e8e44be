"""Session settings the jobs rely on.

Event times are wall-clock UTC.  Parsing and window arithmetic in this
library do not depend on the session time zone, but rendering timestamps as
text (``date_format``) and collecting them to Python do, so every job entry
point pins the session to UTC.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset.

    Read from the running context first (``setCheckpointDir``), then from the
    ``spark.checkpoint.dir`` setting.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def require_checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; iterative and streaming jobs need one.

    On a cluster it must be configured (``spark.checkpoint.dir``).  Only a
    local-mode session without one gets a fresh private folder, since there
    the machine's disk is the whole cluster.
    """
    root = checkpoint_root(spark)
    if root:
        return root
    master = spark.sparkContext.master
    if master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="socialstream-checkpoints-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: iterative and streaming jobs need a "
        "shared folder to cut lineage and keep state"
    )


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder on shared storage for the outputs of one run of job ``name``."""
    return f"{require_checkpoint_root(spark)}/runs/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a frame reading it.

    A reliable checkpoint survives the loss of executors, unlike cached or
    locally checkpointed blocks, and keeps the plans of iterative jobs small.
    """
    require_checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
