"""Input tables of the text operators and the cut of long lineages."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import checkpoint_dir


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that
    later steps, and retries after a lost executor, read it from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder beside the checkpoints and read from there.

    For loops of many rounds: a checkpoint hands all that Spark has inferred
    about its columns on to the next round, which plans ever more slowly.
    """
    folder = f"{checkpoint_dir(df.sparkSession)}/rounds-{uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
