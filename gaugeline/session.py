"""Session settings and the shared work folder.

Jobs that cut lineage or persist intermediate tables write under the folder the cluster
names in ``spark.checkpoint.dir``. The library only reads that setting; callers that run
without one (local tests) set it themselves before calling.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Re-plan joins and partition counts from runtime sizes; split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}
# Not set here: the session time zone (results do not depend on it, all times are
# wall-clock values) and the partition overwrite mode (each store write sets its own).


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set runtime options the jobs are designed for (only session-level options)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and working tables, from the session's settings."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder shared by all executors "
            "(for example with SparkContext.setCheckpointDir)"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/gaugeline/{label}-{uuid.uuid4().hex}"


def materialize(df, label: str = "stage"):
    """Write ``df`` once to a fresh folder under the checkpoint root and read it back.

    The result has no lineage: later actions read the written files instead of running the
    plan again, and a lost executor costs a re-read rather than a recomputation.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
