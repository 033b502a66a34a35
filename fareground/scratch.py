"""Intermediate tables and checkpoints on shared cluster storage.

Lineage is only truncated by writing to shared storage, so losing an executor never loses data. Results
are lazy and may still read these tables, so this module never deletes them. Each application has its
own subdirectory, which a storage retention policy can expire after the application ends.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder. On a cluster it is an
    error, because the executors would each see a different disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fareground-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under this application's scratch directory."""
    return f"{get_checkpoint_dir(spark)}/fareground-{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once by writing it to a scratch Parquet table, and read it back.

    Downstream plans get column pruning and accurate size statistics, so Spark broadcasts the table
    exactly when it is under the session's broadcast threshold.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage of an iteratively updated DataFrame with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
