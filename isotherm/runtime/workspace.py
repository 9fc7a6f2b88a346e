"""Working storage that outlives any executor: folders under the cluster's `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from isotherm.runtime import files
from isotherm.runtime.session import is_local_mode


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="isotherm-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, for output that the caller reads later."""
    return f"{get_shared_folder(spark)}/isotherm-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder and delete it on exit."""
    path = new_output_path(spark, purpose)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a Parquet snapshot of the DataFrame and delete it on exit, for steps that repeat indefinitely."""
    spark = rows.sparkSession
    with scratch_folder(spark, "staged") as folder:
        rows.write.mode("append").parquet(folder)
        yield spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache a DataFrame used by several actions. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
