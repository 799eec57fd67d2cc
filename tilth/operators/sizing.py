"""Size estimation and partition sizing, using file statistics where possible to avoid running a job."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

_SMALL_INPUT_BYTES = 256 << 20
_MIN_TASK_BYTES = 32 << 10

# Target input for a task that holds its rows in memory, where they take over ten times their Parquet size.
_TASK_FILE_BYTES = 16 << 20
_TASK_ROWS = 600_000

# Upper bound on shuffle tasks, unless the session is configured for more.
_MAX_TASKS = 20_000


def estimate_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df`` based on its source files, or a very large value if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_large(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` exceeds the small-input threshold."""
    return estimate_bytes(df) > _SMALL_INPUT_BYTES


def shuffle_tasks(df: DataFrame) -> int:
    """The session's ``spark.sql.shuffle.partitions``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, times: int = 1) -> int:
    """Estimate the tasks needed, at least ``shuffle_tasks``, to fit ``times`` copies of each partition in memory."""
    # Sum the source sizes, because Spark estimates a join as the product of its sides.
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sources = [leaves.apply(index) for index in range(leaves.size())]
    num_tasks = (
        times
        * sum(int(str(source.stats().sizeInBytes())) for source in sources)
        / _TASK_FILE_BYTES
    )
    if num_tasks > shuffle_tasks(df) and any(
        source.nodeName() != "LogicalRelation" for source in sources
    ):
        # Only file sources report accurate sizes. Others, such as micro-batches, can be greatly overestimated.
        num_tasks = times * df.count() / _TASK_ROWS
    return max(shuffle_tasks(df), min(math.ceil(num_tasks), _MAX_TASKS))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input so that expensive per-row work does not leave most cores idle.

    Larger inputs already have enough splits and are not shuffled.
    """
    if df.isStreaming or (size_bytes := estimate_bytes(df)) > _SMALL_INPUT_BYTES:
        return df
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return df.repartition(num_tasks) if num_tasks > max(1, len(df.inputFiles())) else df


def coalesce_for_write(df: DataFrame) -> DataFrame:
    """Merge small partitions before a write to avoid producing small files."""
    # Rebalance by input partition id, because round-robin could distribute rows differently on a task retry.
    return (
        df.withColumn("_origin", spark_partition_id())
        .hint("rebalance", "_origin")
        .drop("_origin")
    )
