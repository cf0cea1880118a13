"""Scratch space on the cluster's shared storage, where results survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from civiclake.sources.files import NO_SUCCESS_MARKER

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor reaches"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="civiclake-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/civiclake/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared folder and read it back.

    This truncates the lineage. Unlike a checkpoint, it also gives the optimizer accurate size
    statistics, so downstream joins broadcast the result only if it is actually small.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.options(**NO_SUCCESS_MARKER).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_measure(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with an aggregate `metric` observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("value")), label)
    return materialized_df, observation.get["value"]
