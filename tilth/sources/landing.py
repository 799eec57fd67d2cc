"""Batch and streaming readers for the landing directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from tilth.operators.columns import nan_to_null
from tilth.operators.ordering import number_rows

# Fail the read on a malformed record or a CSV header that does not match the schema.
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "timeZone": "UTC",
    "header": True,
    "enforceSchema": False,
    "escape": '"',
}

# Process a backlog in micro-batches of this size, so that a failure reprocesses only one batch.
BYTES_PER_BATCH = 64 << 30


def read_records(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read machine-generated ``parquet``, ``json`` or ``csv`` records with an explicit schema."""
    return nan_to_null(
        spark.read.load(path, file_format, schema, **_STRICT_READ_OPTIONS)
    )


def stream_records(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the same records as ``read_records``, processing new files oldest first."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return nan_to_null(reader.load(path, file_format, schema, **_STRICT_READ_OPTIONS))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's text files as ``(line_id, file_id, line_text)`` rows.

    ``file_id`` is the file path. Lines are numbered by path and then by position in the file, even
    when a large file is split across multiple tasks.
    """
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("place_in_split"),
        col("value").alias("line_text"),
    )
    numbered = number_rows(
        lines, ["file_id", "split_start", "place_in_split"], "line_id"
    )
    return numbered.select("line_id", "file_id", "line_text")
