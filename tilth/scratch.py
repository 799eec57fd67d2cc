"""Scratch space for intermediate results, on shared storage so that they survive executor failures."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tilth import files

_scoped_resources: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "scratch", default=None
)


@cache
def _generate_run_name() -> str:
    return f"tilth-{uuid.uuid4().hex}"


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in this run's own folder under ``spark.checkpoint.dir``.

    The run's folder is removed when the application ends.
    """
    run_dir = f"{_shared_folder(spark)}/{_generate_run_name()}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, run_dir)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return f"{run_dir}/{prefix}-{uuid.uuid4().hex[:12]}"


def new_scratch_database_name(spark: SparkSession) -> str:
    """Return a unique name for a catalog database, which is dropped at exit if the session is still active."""
    name = f"tilth_scratch_{uuid.uuid4().hex[:12]}"

    @atexit.register
    def drop_database() -> None:
        with suppress(Exception):
            spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")

    return name


def materialize(
    df: DataFrame, prefix: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, using the ``spark`` session if provided.

    This truncates the lineage, prevents non-deterministic values from being recomputed, and gives
    Spark accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, prefix)
    if (resources := _scoped_resources.get()) is not None:
        resources.append((spark, path))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's ``materialize`` output on exit, so that long runs do not accumulate scratch files."""
    resources: list[tuple[SparkSession, str]] = []
    token = _scoped_resources.set(resources)
    try:
        yield
    finally:
        _scoped_resources.reset(token)
        for spark, path in resources:
            files.delete(spark, path)
