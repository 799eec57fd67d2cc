"""Apply Python functions to Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tilth.llm.columns import text_bytes

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHUNK_LENGTH = 1 << 20
_CHUNK_ROWS = 512


def iter_chunks(*columns: pa.Array) -> Iterator[list[pa.Array]]:
    """Yield aligned slices of text or list columns, each about a million bytes or elements, or one long row."""
    lengths = sum(_lengths(column).astype(np.int64) for column in columns)
    chunk_ids = (
        np.cumsum(np.maximum(lengths, _CHUNK_LENGTH // _CHUNK_ROWS)) // _CHUNK_LENGTH
    )
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(lengths)]
    ):
        if start < stop:
            yield [column[start:stop] for column in columns]


def map_texts(
    texts: Column | list[Column],
    factory: Callable[[], Callable[..., Iterable]],
    return_type: str,
) -> Column:
    """Apply a Python function to the UTF-8 bytes of one or more text columns, treating null as empty.

    Each task calls ``factory()`` once to build a function that maps one list of texts per column to one value per row.
    """
    _prefer_small_batches(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = factory()
        for batch in batches:
            for chunk in iter_chunks(*batch.flatten()):
                yield pa.array(
                    func(*(column.to_pylist() for column in chunk)), arrow_type
                )

    return arrow_udf(process_batches, spark_type)(
        struct(*map(text_bytes, texts if isinstance(texts, list) else [texts]))
    )


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``transform`` as tuples, passing numeric arrays as NumPy views."""
    _prefer_small_batches(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(transform(_iter_tuples(batches)))
        while chunk := list(islice(results, _CHUNK_ROWS)):
            columns = zip(zip(*chunk, strict=True), arrow_schema.types, strict=True)
            yield pa.record_batch(
                [pa.array(values, arrow_type) for values, arrow_type in columns],
                schema=arrow_schema,
            )

    return df.mapInArrow(process_batches, spark_schema)


def _prefer_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless already set. Spark's default is large, and batches are copied several times."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "8m")


def _lengths(column: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return length_func(column).fill_null(0).to_numpy()


def _iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _CHUNK_ROWS):
            yield from zip(
                *map(_column_values, batch.slice(start, _CHUNK_ROWS).columns),
                strict=True,
            )


def _column_values(column: pa.Array) -> list:
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        flat_values = column.values.to_numpy()
        return [
            flat_values[start:stop]
            for start, stop in pairwise(column.offsets.to_pylist())
        ]
    return column.to_pylist()
