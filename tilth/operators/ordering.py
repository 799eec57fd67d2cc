"""Distributed row numbering, running totals and lags that avoid shuffling a whole group to one task.

Each operator splits the sort order into blocks, computes within each block, and then adjusts for
the preceding blocks using one summary row per block.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    expr,
    get,
    lag,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tilth.operators.selection import Order
from tilth.operators.sizing import shuffle_tasks, estimate_task_count
from tilth.scratch import materialize

BLOCK = "_block"


class NumberedRows(NamedTuple):
    """Rows numbered from 0 to ``count - 1``, without gaps or duplicates."""

    rows: DataFrame
    count: int


def partition_by_range(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition ``df`` on ``order_by`` into evenly sized partitions small enough to sort in memory."""
    # Use the input partition id as the last key so that a long run of equal rows can also be split.
    tagged_df = df.withColumn("_origin", spark_partition_id())
    keys = [*order_by, "_origin"]
    if (num_tasks := estimate_task_count(df)) > shuffle_tasks(df):
        return tagged_df.repartitionByRange(num_tasks, *keys).drop("_origin")
    # Omitting the partition count lets Spark coalesce small partitions.
    return tagged_df.repartitionByRange(*keys).drop("_origin")


def sort_into_blocks(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort ``df`` into evenly sized blocks, numbered in sort order in the ``BLOCK`` column.

    Range boundaries are sampled, so materialize the result before using it more than once.
    """
    return (
        partition_by_range(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(BLOCK, spark_partition_id())
    )


def number_rows(
    df: DataFrame, order_by: Order, output_col: str, first: int = 1
) -> DataFrame:
    """Set ``output_col`` to consecutive row numbers starting at ``first``, sorted by any ``order_by``."""
    return _number_sorted(sort_into_blocks(df, order_by), output_col, first)


def number_distinct_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Deduplicate ``df`` and number it like ``number_rows``, keeping task size independent of input size.

    Rows are sorted ascending by ``order_by`` with nulls last. A hash of the whole row breaks ties.
    """
    # Grouping by a floating-point column triggers another shuffle, which would undo the range partitioning.
    if any(
        dtype in ("float", "double")
        for column, dtype in df.dtypes
        if column in order_by
    ):
        raise ValueError("distinct rows cannot be numbered by a floating-point column")
    sort_keys = [*map(asc_nulls_last, order_by), "_content"]
    # The partial aggregate, the final aggregate and the sort each hold a block in memory.
    num_tasks = estimate_task_count(df, times=3)

    # Deduplicate per input partition first so that a heavily duplicated row does not skew one task.
    tagged_df = df.withColumns(
        {"_content": xxhash64(*df.columns), "_origin": spark_partition_id()}
    )
    partially_deduped = (
        tagged_df.repartition(num_tasks, "_content", "_origin")
        .distinct()
        .drop("_origin")
    )
    blocks = (
        partially_deduped.repartitionByRange(num_tasks, *sort_keys)
        .distinct()
        .sortWithinPartitions(*sort_keys)
    )
    return _number_sorted(
        blocks.drop("_content").withColumn(BLOCK, spark_partition_id()),
        output_col,
        first,
    )


def number_by_key(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> NumberedRows:
    """Number rows in one shuffle. ``order_by`` must start with an integer key that has few rows per value.

    Block boundaries and sizes are computed from the key column alone, and nothing is materialized.
    """
    key = col(order_by[0])
    num_blocks = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probabilities = expr(
        f"array({', '.join(f'{block / num_blocks}D' for block in range(1, num_blocks))})"
    )
    boundaries = sorted(
        set(
            df.agg(percentile_approx(key, probabilities, 10 * num_blocks)).first()[0]
            or ()
        )
    )

    def bisect_step(index: Column, step: Column) -> Column:
        return when(
            get(_bigint_array(boundaries), index + step - 1) <= key, index + step
        ).otherwise(index)

    steps = lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])
    row_index = row_number().over(Window.partitionBy(BLOCK).orderBy(*order_by)) - 1
    return _apply_block_offsets(
        df.withColumn(BLOCK, aggregate(steps, lit(0), bisect_step)),
        row_index,
        output_col,
    )


def number_in_read_order(df: DataFrame, output_col: str) -> NumberedRows:
    """Number rows without a shuffle. ``df`` must come directly from a source with deterministic partitioning."""
    return _apply_block_offsets(
        df.withColumn(BLOCK, spark_partition_id()), _index_in_partition(), output_col
    )


def _number_sorted(blocks: DataFrame, output_col: str, first: int) -> DataFrame:
    indexed_df = materialize(
        blocks.withColumn("_place", _index_in_partition()), "numbered"
    )
    return _apply_block_offsets(
        indexed_df, col("_place") + first, output_col
    ).rows.drop("_place")


def _apply_block_offsets(
    df: DataFrame, local_index: Column, output_col: str
) -> NumberedRows:
    sizes = dict(df.groupBy(BLOCK).count().collect())
    offsets = _bigint_array(
        list(
            accumulate(
                (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
            )
        )
    )
    return NumberedRows(
        df.withColumn(output_col, offsets[col(BLOCK)] + local_index).drop(BLOCK),
        sum(sizes.values()),
    )


def _index_in_partition() -> Column:
    # The low 33 bits of monotonically_increasing_id are the row's index within its partition.
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def _bigint_array(values: Sequence[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<bigint>"
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a per-key ``running_<col>``, including the current row, and ``total_<col>`` for each value column.

    ``order_by`` must be unique within a key, and ``block`` must be non-decreasing in that order.
    """
    df = df.withColumn("_slice", struct(*keys, block.alias(BLOCK)))
    key_window = Window.partitionBy(*(f"_slice.{key}" for key in keys))
    preceding_blocks = key_window.orderBy(f"_slice.{BLOCK}").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = (
        df.groupBy("_slice")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            "_slice",
            *(
                zeroifnull(F.sum(name).over(preceding_blocks)).alias(f"running_{name}")
                for name in value_cols
            ),
            *(
                F.sum(name).over(key_window).alias(f"total_{name}")
                for name in value_cols
            ),
        )
    )
    block_window = (
        Window.partitionBy("_slice")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(block_window)
        for name in value_cols
    }
    return df.join(block_offsets, "_slice").withColumns(running).drop("_slice")


def neighbours(df: DataFrame, key: str, position_col: str, block: Column) -> DataFrame:
    """Return each key's pairs of consecutive positions as ``(key, previous, position_col)``.

    ``position_col`` must be unique within a key, and ``block`` must be non-decreasing in that order.
    """
    df = df.select(key, position_col, block.alias(BLOCK))
    block_window = Window.partitionBy(key, BLOCK).orderBy(position_col)
    intra_block_pairs = df.select(
        key, lag(position_col).over(block_window).alias("previous"), position_col
    )
    bounds = df.groupBy(key, BLOCK).agg(
        F.min(position_col).alias(position_col), F.max(position_col).alias("_last")
    )
    key_window = Window.partitionBy(key).orderBy(BLOCK)
    cross_block_pairs = bounds.select(
        key, lag("_last").over(key_window).alias("previous"), position_col
    )
    return intra_block_pairs.unionByName(cross_block_pairs).filter(
        col("previous").isNotNull()
    )
