"""Staging tables and skew-resistant joins for multi-pass operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tilth import files
from tilth.operators.joins import join_skewed
from tilth.scratch import new_scratch_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HOT_KEYS = 50_000
_ROWS_PER_SALT = 1_000
_NARROW_BROADCAST_ROWS = 1_000_000


class Workspace:
    """Manage staging tables in the shared scratch directory, which truncate lineage and survive executor loss.

    Exiting the ``with`` block deletes all tables except those written with ``result``.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard(*self._folders)

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` to Parquet and read it back. Upstream shuffle files are cleaned up immediately."""
        path = new_scratch_path(self.spark, label)
        with _override_conf(self.spark, _SHUFFLE_CLEANUP, "true"):
            df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._folders[table] = path
        return table

    def result(self, df: DataFrame, label: str) -> DataFrame:
        """Like ``stage``, but retain the table until the application ends."""
        table = self.stage(df, label)
        del self._folders[table]
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete staged tables that will not be read again."""
        for table in tables:
            files.delete(self.spark, self._folders.pop(table))


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def shuffle_tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_with_key_counts(
    df: DataFrame, lookup: DataFrame, key: str, count_col: str, how: str = "inner"
) -> DataFrame:
    """Join to a staged ``lookup`` whose ``count_col`` holds the precomputed row count of each key in ``df``.

    Hot keys are salted to spread their rows across tasks. Salt counts are broadcast for only the 50,000
    most frequent keys; any other key accounts for less than 1/50,000 of the rows.
    """
    target_salts = least(
        ceil(col(count_col) / _ROWS_PER_SALT), lit(4 * shuffle_tasks(df.sparkSession))
    )
    hot_keys = (
        lookup.filter(col(count_col) > _ROWS_PER_SALT)
        .orderBy(desc(count_col), key)
        .limit(_HOT_KEYS)
    )
    salt_counts = broadcast(hot_keys.select(key, target_salts.alias("_ways")))
    num_salts = coalesce("_ways", lit(1))
    salt = pmod(xxhash64(spark_partition_id(), *df.columns), num_salts)
    salted_df = df.join(salt_counts, key, "left").select(
        *df.columns, salt.alias("_salt")
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated_lookup = lookup.join(salt_counts, key, "left").select(
        *lookup.columns, all_salts.alias("_salt")
    )
    return salted_df.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def join_narrow_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a staged ``lookup`` with a few fixed-width columns.

    A lookup of up to a million rows is broadcast to avoid shuffling ``df``. Otherwise both sides
    are shuffled, with hot keys salted.
    """
    if lookup.count() <= _NARROW_BROADCAST_ROWS:
        return df.join(broadcast(lookup), key, how)
    return join_skewed(df, lookup, [key], how)
