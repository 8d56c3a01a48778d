"""Session-level settings shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """All event times are UTC; calendar fields and dates must be read in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set by whoever runs the job, because it
    has to be visible to every executor.  In local mode, when nothing is set,
    a fresh folder is created so that tests and notebooks work unchanged.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            sc.setCheckpointDir(conf)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="sessioncast-ckpt-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
            )
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for a written table.

    What is written there goes when the application ends.
    """
    parent = f"{checkpoint_dir(spark)}/sessioncast"
    folder = spark._jvm.org.apache.hadoop.fs.Path(parent)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return f"{parent}/{name}-{uuid.uuid4().hex}"


def discard(spark: SparkSession, path: str) -> None:
    """Delete a table under a folder from ``scratch_path`` once nothing reads it any more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by checkpointing to the shared folder.

    Used before a result is read several times (counts, samples, final pass),
    so that every pass sees the same rows even if executors are lost.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table that is read several times, and return it as read back.

    Unlike a checkpoint it is stored by column, so later steps read only the columns they use.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
