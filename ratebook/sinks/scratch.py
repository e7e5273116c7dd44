"""Scratch space in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ratebook.sinks.files import Location, TemporaryFolder
from ratebook.sinks.folders import write_partitioned

# Scratch directories created during the innermost active ``materialize_and_cleanup`` call.
_scratch_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory that is shared by all executors and deleted on application exit.

    It is created under ``spark.checkpoint.dir``, which may be unset only in local mode.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    folder = TemporaryFolder(Location(spark, base_dir))
    _scratch_folders.get([]).append(folder)
    return str(folder)


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so the result is broadcast only if it is within the broadcast threshold.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    write_partitioned(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics collected in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(df.observe(observation, *metrics)), observation.get


def materialize_and_cleanup(
    compute: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Materialize ``compute(*args)``, then delete its intermediate scratch directories."""
    created_folders = []
    token = _scratch_folders.set(created_folders)
    try:
        df = compute(*args)
    finally:
        _scratch_folders.reset(token)
    result = materialize(df)
    for folder in created_folders:
        folder.remove()
    return result
