"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs: event times are read and bucketed in UTC, the
# strict datetime parser rejects near-miss dates instead of raising, and
# adaptive execution re-plans joins and shuffle sizes at run time. A file-open
# cost of 1 MiB lets Spark split a small input across all cores (it divides the
# input bytes by the core count, but never below the open cost). Readings take
# only a few bytes each in Parquet, so a task's share ends at 16 MiB: that is some
# millions of rows already, and a task's memory must not grow with the input.
SESSION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(16 * 1024 * 1024),
    "spark.sql.files.openCostInBytes": str(1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs depend on; returns the session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    Uses ``spark.checkpoint.dir`` as the cluster names it, or else the directory
    set with ``setCheckpointDir``. Only a session on the local machine may name
    neither; it gets a private folder.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or _LOCAL_DIRS.get(sc.applicationId) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="gaugeflow-")
        _LOCAL_DIRS[sc.applicationId] = path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


# Private folders made for sessions that name no checkpoint directory.
_LOCAL_DIRS: dict[str, str] = {}


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/gaugeflow/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Later steps read the written table (column-pruned, without recomputing its
    lineage), and a lost executor costs a re-read instead of a recomputation.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
