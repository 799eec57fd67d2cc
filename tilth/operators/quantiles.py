"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all the distinct values of a group in one task's memory. This module
counts the values, ranks them in blocks across the cluster, and selects the required ranks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, when

from tilth.operators.ordering import BLOCK, sort_into_blocks, with_running_totals
from tilth.scratch import materialize


def rank_values(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return one ranked row per group and distinct non-null value of ``value_col``.

    ``copies`` is the value's frequency, ``first_rank`` its lowest zero-based rank, and ``value_count``
    the group's total number of values. Rows are weighted by ``weight_col`` if given, otherwise by 1.
    """
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, col(value_col).alias("value"))
        .agg(F.sum(weight_col or lit(1)).alias("copies"))
    )
    blocks = materialize(sort_into_blocks(counts, [*keys, "value"]), "value-counts")
    return with_running_totals(blocks, keys, "value", col(BLOCK), ["copies"]).select(
        *keys,
        "value",
        "copies",
        (col("running_copies") - col("copies")).alias("first_rank"),
        col("total_copies").alias("value_count"),
    )


def quantile(
    probability: float, offset: Column | int = 0, count: Column | None = None
) -> Column:
    """Build an aggregate over ``rank_values`` for the linearly interpolated quantile at ``probability``.

    Pass ``offset`` and ``count`` to skip the lowest ``offset`` values and use only the next ``count``.
    """
    position = probability * ((col("value_count") if count is None else count) - 1)

    def get_value_at(rank: Column) -> Column:
        contains_rank = (rank + offset - col("first_rank")).between(
            0, col("copies") - 1
        )
        return F.max(when(contains_rank, col("value")))

    lower = get_value_at(floor(position))
    upper = get_value_at(ceil(position))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position % 1)
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with non-null values, with a quantile column for each entry in ``probabilities``."""
    ranked = rank_values(df, keys, value_col)
    return ranked.groupBy(*keys).agg(
        *(quantile(p).alias(name) for name, p in probabilities.items())
    )
