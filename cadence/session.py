"""Session settings the jobs rely on.

The caller owns the ``SparkSession``. Jobs read the shared checkpoint folder
from ``spark.checkpoint.dir``; only when no folder is set do they fall back to
a folder under the session's warehouse, which is shared storage on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs at scale: adaptive execution re-plans joins and
# partition counts at run time, splits skewed join partitions and coalesces
# small shuffle partitions; sorted bucketed reads keep co-located joins free
# of exchanges; checkpoints that nothing refers to any more are removed.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints: ``spark.checkpoint.dir`` if set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf
    return warehouse_dir(spark).rstrip("/") + "/_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, keeping a folder that is already set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return sc.getCheckpointDir()


def new_checkpoint_location(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """The rows of ``df``, computed once: written under the checkpoint root as Parquet, a fraction of a plain checkpoint's size."""
    location = new_checkpoint_location(df.sparkSession, job)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
