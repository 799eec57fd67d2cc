"""Farm-level aggregations of readings: daily summaries, activity, crop range compliance and anomaly hotspots."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_add,
    unix_date,
    xxhash64,
)

from tilth.functions.means import mean_of_parts, mean_parts, pooled_mean
from tilth.functions.numeric import is_finite
from tilth.operators.components import connected_components
from tilth.operators.joins import join_lookup
from tilth.operators.selection import first_per_key
from tilth.plans.regions import with_region_name
from tilth.scratch import materialize

# Measure columns included in the daily summaries, keyed by short name.
DAILY_MEASURES = {
    "moisture": "soil_moisture_pct",
    "temp": "temperature_c",
    "ndvi": "ndvi_index",
}
TRAILING_DAYS = 7

# A theta sketch of 2^14 hashes is exact up to that many farms and has a standard error of 0.8% above that.
_SKETCH_BITS = 14


def _trailing_window(key: str) -> WindowSpec:
    return (
        Window.partitionBy(key)
        .orderBy(unix_date("reading_date"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )


def aggregate_farm_days(
    readings: DataFrame, measures: Mapping[str, str] = DAILY_MEASURES
) -> DataFrame:
    """Compute the reading count, anomaly count and ``mean_parts`` of each measure per farm and UTC date."""
    return (
        readings.dropna(subset=["farm_id", "reading_date"])
        .groupBy("farm_id", "reading_date")
        .agg(
            count("*").alias("readings"),
            F.sum("anomaly_flag").alias("anomaly_count"),
            *mean_parts(**measures),
        )
    )


def with_daily_means(daily_df: DataFrame) -> DataFrame:
    """Add daily means and the trailing 7-day moisture mean to the output of ``aggregate_farm_days``."""
    daily_means = {f"avg_{name}": mean_of_parts(name) for name in DAILY_MEASURES}
    trailing_mean = pooled_mean("moisture", over=_trailing_window("farm_id"))
    return daily_df.withColumns({**daily_means, "avg_moisture_7d": trailing_mean})


def active_farms(readings: DataFrame, regions: DataFrame) -> DataFrame:
    """Estimate the number of distinct reporting farms per region, daily and over the trailing week.

    One theta sketch is built per region and day. The weekly estimate is the union of seven daily sketches.
    """
    daily_sketches = (
        readings.dropna(subset=["farm_id", "reading_date"])
        .groupBy("region_id", "reading_date")
        .agg(
            count("*").alias("readings"),
            theta_sketch_agg(xxhash64("farm_id"), _SKETCH_BITS).alias("farms"),
        )
    )
    weekly_sketch = theta_union_agg("farms", _SKETCH_BITS).over(
        _trailing_window("region_id")
    )
    return with_region_name(daily_sketches, regions).select(
        "region_name",
        "reading_date",
        "readings",
        theta_sketch_estimate("farms").alias("active_farms"),
        theta_sketch_estimate(weekly_sketch).alias("active_farms_7d"),
    )


def crop_range_compliance(readings: DataFrame, crops: DataFrame) -> DataFrame:
    """Count readings outside the crop's ideal ranges for their region, per farm and crop."""
    measures = {"temp": "temperature_c", "humidity": "humidity_pct", "ph": "soil_ph"}
    bounds = {name: (f"ideal_{name}_min", f"ideal_{name}_max") for name in measures}
    join_keys = ["crop_type", "region_id"]
    joined_df = join_lookup(
        readings.dropna(subset=["farm_id", *join_keys]).select(
            "farm_id", *join_keys, *measures.values()
        ),
        crops.select(
            *join_keys, *(bound for pair in bounds.values() for bound in pair)
        ),
        join_keys,
    )
    out_of_range = {
        name: ~col(measures[name]).between(*map(col, bounds[name])) for name in measures
    }
    return joined_df.groupBy("farm_id", "crop_type").agg(
        count("*").alias("readings"),
        *(
            count_if(condition).alias(f"{name}_outside")
            for name, condition in out_of_range.items()
        ),
        count_if(greatest(*out_of_range.values())).alias("any_outside"),
    )


def find_anomaly_hotspots(
    readings: DataFrame,
    farms: DataFrame,
    max_readings_per_anomaly: int = 20,
    cells_per_degree: int = 100,
) -> DataFrame:
    """Cluster stressed farms into hotspots of adjacent grid cells.

    A farm is stressed if its anomaly rate is at least ``1 / max_readings_per_anomaly``. Graph nodes
    are cells rather than farms, so a dense cell costs no more than a sparse one.
    """
    stressed_farms = (
        readings.groupBy("farm_id")
        .agg(
            (F.sum("anomaly_flag") * max_readings_per_anomaly >= count("*")).alias(
                "stressed"
            )
        )
        .filter("stressed")
    )
    coord_cols = ["latitude", "longitude"]
    farm_locations = farms.select("farm_id", *coord_cols).filter(
        is_finite(farms.latitude) & is_finite(farms.longitude)
    )
    cell = _grid_cell(*(floor(col(name) * cells_per_degree) for name in coord_cols))
    farm_cells = first_per_key(farm_locations, ["farm_id"], coord_cols).join(
        stressed_farms, "farm_id"
    )
    farm_cells = materialize(
        farm_cells.select("farm_id", cell.alias("node")), "stressed-farms"
    )

    cells = farm_cells.groupBy("node").agg(
        F.min("farm_id").alias("first_farm"), count("*").alias("farms")
    )
    components = connected_components(_build_adjacency_edges(cells.select("node")))
    cells = cells.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    cells = materialize(cells, "cells")
    hotspots = cells.groupBy("component").agg(
        F.min("first_farm").alias("hotspot_id"), F.sum("farms").alias("hotspot_farms")
    )
    cell_hotspots = join_lookup(
        cells.select("node", "component"), hotspots, ["component"]
    )
    return join_lookup(farm_cells, cell_hotspots, ["node"]).select(
        "farm_id", "hotspot_id", "hotspot_farms"
    )


def _grid_cell(row: Column, column: Column) -> Column:
    return struct(row.alias("row"), column.alias("column"))


def _build_adjacency_edges(cells: DataFrame) -> DataFrame:
    """Build edges between cells that share a side or corner, using only forward offsets to avoid duplicates."""
    forward_neighbours = (
        _grid_cell(
            try_add("node.row", lit(row_offset)),
            try_add("node.column", lit(column_offset)),
        )
        for row_offset, column_offset in ((0, 1), (1, -1), (1, 0), (1, 1))
    )
    candidates = cells.select(
        col("node").alias("a"), explode(array(*forward_neighbours)).alias("b")
    )
    return candidates.join(cells.toDF("b"), "b", "left_semi")
