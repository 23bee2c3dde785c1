"""Reading a layer table by name, as a snapshot or incrementally."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession, root: str, name: str, streaming: bool = False, files_per_trigger: int | None = None
) -> DataFrame:
    """``root/name`` as a batch snapshot, or as a stream of newly added files.

    The stream takes its schema from the table as it stands, so it can start
    on a table that already holds data.  ``files_per_trigger`` bounds the files
    of one micro-batch.
    """
    path = f"{root.rstrip('/')}/{name}"
    if not streaming:
        return spark.read.parquet(path)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is stored there; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
