"""Skew-aware joins that broadcast lookups known to be small and otherwise salt the hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tilth.operators.sizing import fits_broadcast
from tilth.scratch import materialize

# Several salt buckets may hash to the same task, so each bucket is much smaller than a task's share of the rows.
_SALT_BUCKETS_PER_TASK = 32


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join ``df``, which may be heavily skewed, to a stored table with few rows per key.

    A small ``lookup`` is broadcast. A larger one is shuffled, with hot keys salted to spread their rows
    across tasks. ``how`` is an inner or any left join type, and ``where`` is an extra join condition.
    The two sides must not share any column names other than the join keys ``on``.
    """
    if fits_broadcast(lookup):
        return _join(df, broadcast(lookup), on, how, where)
    salted_df, replicated_lookup = _salt(df, lookup, on)
    return _join(salted_df, replicated_lookup, [*on, "_salt"], how, where).drop("_salt")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Apply ``join_skewed`` to a ``lookup`` that is computed rather than stored.

    Spark estimates an aggregate to be as large as its input. Unless that estimate is already small
    enough to broadcast, the lookup is materialized first to get its actual size.
    """
    return join_skewed(
        df,
        lookup if fits_broadcast(lookup) else materialize(lookup, "lookup"),
        on,
        how,
        where,
    )


def _join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, where: Column | None
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in on}
    conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _salt(
    df: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt the rows of each hot key and replicate its lookup rows once per salt value."""
    key_hash = xxhash64(*on)
    hot_keys = broadcast(_find_hot_keys(df, key_hash))
    num_salts = coalesce("_ways", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(hot_keys, key_hash == col("_key"), "left").select(
            *side.columns, salt.alias("_salt")
        )

    # The salt must be deterministic across task retries. That rules out random numbers and doubles, whose
    # last digit can depend on summation order. The partition id separates duplicates across partitions.
    row_hash = xxhash64(
        spark_partition_id(), *(name for name, dtype in df.dtypes if dtype != "double")
    )
    return add_salt(df, pmod(row_hash, num_salts)), add_salt(
        lookup, explode(sequence(lit(0), num_salts - 1))
    )


def _find_hot_keys(df: DataFrame, key: Column) -> DataFrame:
    """Return the most frequent keys, at most one per shuffle partition, and each key's salt bucket count.

    An omitted key cannot have more rows than an average shuffle partition.
    """
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = df.groupBy(key.alias("_key")).count()
    top_keys = materialize(
        key_counts.orderBy(desc("count")).limit(num_tasks), "hot-keys"
    )
    bucket_size = max(
        1,
        (top_keys.agg(F.sum("count")).first()[0] or 0)
        / (num_tasks * _SALT_BUCKETS_PER_TASK),
    )
    return top_keys.select("_key", ceil(col("count") / bucket_size).alias("_ways"))
