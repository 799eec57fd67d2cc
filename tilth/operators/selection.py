"""Row selection: first or last row per key, deduplication and top-N."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    max_by,
    min_by,
    struct,
)

Order = Sequence[Column | str]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key, sorted ascending by ``order_by`` with nulls first."""
    return _select_one_per_key(df, keys, order_by, min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the last row per key, sorted ascending by ``order_by`` with nulls first."""
    return _select_one_per_key(df, keys, order_by, max_by)


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    # Unlike a window, an aggregate shuffles only one candidate per key from each task, regardless of skew.
    payload = struct(*(name for name in df.columns if name not in keys))
    selected_df = df.groupBy(*keys).agg(
        agg_func(payload, struct(*order_by)).alias("_chosen")
    )
    return selected_df.select(
        *(name if name in keys else f"_chosen.{name}" for name in df.columns)
    )


def prefilter_latest(
    df: DataFrame, keys: Sequence[str], time_col: str, max_buffer_rows: int = 400_000
) -> DataFrame:
    """Drop rows superseded by a later row with the same ``keys`` in their partition, without a sort or shuffle.

    All rows with their key's latest ``time_col`` are kept, treating null as earliest. Some older rows may
    remain, because partitions are filtered independently and each buffers only about ``max_buffer_rows``.
    """
    min_timestamp = np.iinfo(np.int64).min

    def filter_latest(batches: list[pa.RecordBatch]) -> pa.Table:
        table = pa.Table.from_batches(batches)
        group_ids = np.zeros(table.num_rows, np.int64)
        for key in keys:
            encoded_key = table[key].combine_chunks().dictionary_encode("encode")
            composite_ids = pa.array(
                group_ids * len(encoded_key.dictionary) + encoded_key.indices.to_numpy()
            )
            group_ids = (
                composite_ids.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        timestamps = (
            table[time_col].cast(pa.int64()).fill_null(min_timestamp).to_numpy()
        )
        latest_by_group = np.full(table.num_rows, min_timestamp)
        np.maximum.at(latest_by_group, group_ids, timestamps)
        return table.filter(timestamps == latest_by_group[group_ids])

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += batch.num_rows
            if row_count >= max_buffer_rows:
                latest = filter_latest(buffer)
                buffer = latest.to_batches()
                row_count = latest.num_rows
                if row_count > max_buffer_rows // 2:
                    yield from buffer
                    buffer, row_count = [], 0
        if row_count:
            yield from filter_latest(buffer).to_batches()

    return df.mapInArrow(filter_partition, df.schema)


def deduplicate_rows(df: DataFrame, position_col: str) -> DataFrame:
    """Deduplicate on all columns except ``position_col``, keeping the first occurrence. Nulls compare equal."""
    dedup_cols = [name for name in df.columns if name != position_col]
    return (
        df.groupBy(*dedup_cols)
        .agg(F.min(position_col).alias(position_col))
        .select(*df.columns)
    )


def top_rows(
    df: DataFrame, limit: int, order_by: Order, per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, overall or within each ``per`` group.

    In both cases Spark reduces each partition to its top ``limit`` rows before the shuffle.
    """
    if not per:
        return df.orderBy(*order_by).limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(col("_place") <= limit)
        .drop("_place")
    )


def get_latest_rows(
    df: DataFrame, limit: int, time_col: str, id_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest ``limit`` rows, breaking ties deterministically by highest id, then all other columns."""
    tiebreakers = [
        asc_nulls_last(name)
        for name in df.columns
        if name not in (time_col, id_col, *per)
    ]
    return top_rows(
        df,
        limit,
        [desc_nulls_last(time_col), desc_nulls_last(id_col), *tiebreakers],
        per,
    )
