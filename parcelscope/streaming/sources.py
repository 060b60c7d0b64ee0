"""Streaming reads of the catalogue tables and versioned result folders."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.settings import is_file
from parcelscope.sources.tables import table_path


def table_stream(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream: every file added to it becomes new input.

    The table may be a folder of Parquet files or a single ``<name>.parquet`` file;
    files are taken in modification-time order.  ``_position`` (file time, file path,
    row index) gives each row's place in the stream.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    else:
        stream = reader.parquet(path)
    return with_position(stream)


def folder_stream(spark: SparkSession, path: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream, with ``_position``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_position(reader.parquet(path))


def with_position(stream: DataFrame) -> DataFrame:
    return stream.withColumn("_position", F.struct(
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.row_index").alias("row_index")))


def read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a Parquet folder written by a job, or None when nothing was written yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text or "Path does not exist" in text:
            return None
        raise


def write_batch(df: DataFrame, path: str, column: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``column=batch_id``.

    Dynamic partition overwrite replaces only that partition, and it becomes visible
    only when the write commits; replaying a batch after a failure rewrites the same
    partition, so the folder holds each batch exactly once.
    """
    (df.withColumn(column, F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))
