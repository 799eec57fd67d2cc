"""Region lookups and the dashboard's region filter."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, broadcast, col, explode, lit

from tilth.operators.sizing import estimate_bytes

# The region table is maintained manually and does not grow with the data.
# Above this size, Spark chooses the join strategy.
MAX_BROADCAST_BYTES = 8 << 20


def region_lookup(regions: DataFrame, *extra_cols: str) -> DataFrame:
    """Select region ids and names, with a broadcast hint if the estimated size is small enough."""
    lookup = regions.select("region_id", "region_name", *extra_cols)
    return (
        broadcast(lookup) if estimate_bytes(lookup) <= MAX_BROADCAST_BYTES else lookup
    )


def with_region_id(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``region_id`` by exact match on ``region_name``. Unknown regions get null."""
    return df.join(region_lookup(regions), "region_name", "left")


def with_region_name(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Add or replace ``region_name`` from the region table, dropping rows with an unknown ``region_id``."""
    return df.drop("region_name").join(region_lookup(regions), "region_id")


def filter_known_regions(
    df: DataFrame, regions: DataFrame, by: str = "region_id"
) -> DataFrame:
    return df.join(region_lookup(regions), by, "left_semi")


@dataclass(frozen=True)
class RegionScope:
    """Region filter for a panel, which applies ``select`` to its rows and adds ``keys`` to its grouping keys."""

    select: Callable[[DataFrame], DataFrame] = lambda df: df
    keys: tuple[str, ...] = ()


ALL_REGIONS = RegionScope()
REGION_FILTER = "region_filter"


def single_region_scope(regions: DataFrame, name: str) -> RegionScope:
    """Build a scope for the region called ``name``, filtering on its id to allow predicate pushdown."""
    region = regions.filter(col("region_name") == name).first()
    if region is None:
        raise ValueError(f"no region is called {name!r}")
    return RegionScope(lambda df: df.filter(col("region_id") == region.region_id))


def all_filters_scope(regions: DataFrame) -> RegionScope:
    """Build a scope that computes every region filter value in one pass.

    Each row contributes to the unfiltered (null) group and, if its region is known, to that region's group.
    """
    lookup = region_lookup(regions).withColumnRenamed("region_name", "_listed")
    filter_values = explode(array_distinct(array(lit(None), "_listed")))

    def explode_filters(df: DataFrame) -> DataFrame:
        return (
            df.join(lookup, "region_id", "left")
            .withColumn(REGION_FILTER, filter_values)
            .drop("_listed")
        )

    return RegionScope(explode_filters, (REGION_FILTER,))
