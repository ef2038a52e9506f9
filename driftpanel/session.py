"""Where jobs keep their intermediate and output data.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``. The setting
is read from the session; only a local-mode session without it gets a private folder of its
own, so a cluster job never falls back to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for ``DataFrame.checkpoint`` as well."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="driftpanel-"))
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    checkpoint_root(spark)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stage(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` once as Parquet under the shared checkpoint folder and read it back.

    Used where a plan reads the same intermediate several times: the lineage is cut at a
    reliable copy, so later reads neither recompute it nor depend on executor-local data.
    """
    path = new_run_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
