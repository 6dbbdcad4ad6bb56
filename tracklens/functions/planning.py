"""Helpers for the shared work folder of stored tables and checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide work folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, stored tables and lineage cuts go below it, so they
    survive the loss of any executor. Only a local session may leave it unset; it
    uses its warehouse folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if not path:
        if not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = spark.conf.get("spark.sql.warehouse.dir") + "/_tracklens_work"
    return path.rstrip("/")


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a SparkContext (such as Spark Connect) only have the setting.
        return None


def unique_subdir(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the shared work folder, for one job run."""
    import uuid

    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table that several later steps read to the shared work folder, and read it from there."""
    path = unique_subdir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def use_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the shared work folder.

    A checkpoint folder the session already names is kept; one is set only
    where none is set.
    """
    current = _context_checkpoint_dir(spark)
    if current:
        return current
    path = f"{shared_dir(spark)}/checkpoints"
    try:
        spark.sparkContext.setCheckpointDir(path)
    except Exception:
        spark.conf.set("spark.checkpoint.dir", path)
    return path
