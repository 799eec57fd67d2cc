"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    lit,
    make_valid_utf8,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
    zip_with,
)

_SCAN_CHUNK = 256


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(name).cast("string"), lit(""))


def text_bytes(text: Column) -> Column:
    """Convert ``text`` to valid UTF-8 bytes. Null becomes empty and invalid sequences become U+FFFD."""
    return make_valid_utf8(coalesce(text.cast("string"), lit(""))).cast("binary")


def row_key() -> Column:
    """Build a composite key from the document id and text hash. As a struct, it joins even when the id is null."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it inside every lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond the precision of a double."""
    return call_function("div", dividend, lit(divisor))


def array_sum(values: Column, data_type: str = "double") -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def exclusive_prefix_sums(values: Column) -> Column:
    """Return the sum of all preceding elements for each element of an integer array."""

    def scan(arr: Column, initial: Column) -> Column:
        sums = aggregate(
            arr,
            array(initial),
            lambda acc, x: concat(acc, array(element_at(acc, -1) + x)),
        )
        return F.slice(sums, 1, size(arr))

    # Each scan step copies the accumulator, so long arrays are scanned in chunks.
    def split_into_chunks(arr: Column) -> Column:
        starts = sequence(lit(1), size(arr) + 1, lit(_SCAN_CHUNK))
        return transform(starts, lambda start: F.slice(arr, start, _SCAN_CHUNK))

    def scan_chunks(chunks: Column) -> Column:
        chunk_offsets = scan(
            transform(chunks, lambda chunk: array_sum(chunk, "long")),
            lit(0).cast("long"),
        )
        return flatten(zip_with(chunks, chunk_offsets, scan))

    return let(let(values, split_into_chunks), scan_chunks)
