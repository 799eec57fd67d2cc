"""Refresh the dashboard's panel tables and build its period report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from tilth import files
from tilth.operators.columns import union_all
from tilth.operators.sizing import coalesce_for_write
from tilth.plans import panels, views
from tilth.plans.regions import REGION_FILTER, all_filters_scope, single_region_scope
from tilth.scratch import materialize, scratch_scope
from tilth.session import run_concurrently
from tilth.warehouse import catalog
from tilth.warehouse.output import Output
from tilth.warehouse.star import Period, StarSchema
from tilth.warehouse.warehouse import Warehouse


def refresh_dashboard(
    warehouse: Warehouse,
    soil_tests: DataFrame,
    source: StarSchema | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Rebuild the eight ``panel_*`` tables from ``source``, which defaults to the warehouse.

    Each table contains its panel's data for every region filter value, computed in a single pass. All
    eight share a folder that is swapped in as a unit, so they always come from the same refresh.
    Return the row count for each panel and filter value.
    """
    star = source or warehouse
    output = _dashboard_output(warehouse)
    with scratch_scope(), output.replacing() as staging_path:
        panel_dfs = _build_panels(star, star.readings_in(period), soil_tests)

        def write_panel(panel: str) -> None:
            coalesce_for_write(panel_dfs[panel]).sortWithinPartitions(
                REGION_FILTER
            ).write.parquet(f"{staging_path}/{panel}")

        run_concurrently(warehouse.spark, write_panel, panel_dfs)
    stored_panels = {}
    for panel, df in panel_dfs.items():
        stored_panels[panel] = warehouse.spark.read.schema(df.schema).parquet(
            f"{output.folder}/{panel}"
        )
        if warehouse.database:
            catalog.register_unpartitioned_table(
                warehouse.spark,
                f"{warehouse.database}.panel_{panel}",
                f"{output.folder}/{panel}",
            )
    return _panel_row_counts(stored_panels, star.regions)


def read_panel(
    warehouse: Warehouse, panel: str, region: str | None = None
) -> DataFrame:
    """Read a panel from the latest refresh, optionally filtered to one region."""
    df = warehouse.spark.read.parquet(
        f"{_dashboard_output(warehouse).current()}/{panel}"
    )
    return df.filter(col(REGION_FILTER).eqNullSafe(region)).drop(REGION_FILTER)


def read_stored_panels(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the latest panel tables keyed by name, or an empty dict if no refresh has run."""
    try:
        folder = _dashboard_output(warehouse).current()
    except FileNotFoundError:
        return {}
    panel_names = files.glob_paths(warehouse.spark, folder, "[a-z]*")
    return {
        f"panel_{panel}": warehouse.spark.read.parquet(f"{folder}/{panel}")
        for panel in panel_names
    }


def period_report(
    star: StarSchema, period: Period, region: str | None = None
) -> DataFrame:
    """Compute per-region metrics for the ``chosen`` and ``previous`` periods, scanning only their dates."""
    regions = (
        star.regions
        if region is None
        else single_region_scope(star.regions, region).select(star.regions)
    )
    return union_all(
        panels.compute_region_metrics(
            star.readings_in(time_range), star.farms, regions
        ).select(lit(label).alias("period"), "*")
        for label, time_range in (("chosen", period), ("previous", period.previous))
    )


def _dashboard_output(warehouse: Warehouse) -> Output:
    return Output(warehouse.spark, f"{warehouse.folder}/dashboard")


def _build_panels(
    star: StarSchema, readings: DataFrame, soil_tests: DataFrame
) -> dict[str, DataFrame]:
    farms = star.farms
    regions = star.regions
    harvests = star.harvests
    scope = all_filters_scope(regions)
    farm_totals = materialize(
        views.farm_totals(readings, rainfall="rainfall_mm"), "farm-totals"
    )
    return {
        "kpi_strip": panels.kpi_strip(readings, farms, regions, harvests, scope),
        "zone_health": panels.zone_cards(
            views.zones_from_totals(farm_totals, regions, harvests), regions, scope
        ),
        "sensor_trend": panels.sensor_trend(readings, scope),
        "yield_by_crop_region": panels.yield_by_crop_region(
            harvests, farms, regions, scope
        ),
        "moisture_grid": panels.moisture_grid(readings, scope),
        "alert_feed": panels.alert_feed(readings, regions, scope),
        "npk_vs_optimal": panels.npk_vs_optimal(soil_tests, star.crops, scope),
        "zone_sensor_summary": panels.sensor_means_from_totals(
            farm_totals, regions, scope
        ),
    }


def _panel_row_counts(
    stored_panels: dict[str, DataFrame], regions: DataFrame
) -> DataFrame:
    written_df = union_all(
        df.select(REGION_FILTER, lit(panel).alias("panel"), lit(1).alias("rows"))
        for panel, df in stored_panels.items()
    )
    panel_col = explode(lit(list(stored_panels))).alias("panel")
    zero_counts_df = (
        all_filters_scope(regions)
        .select(regions)
        .select(REGION_FILTER, panel_col, lit(0).alias("rows"))
    )
    return (
        written_df.unionByName(zero_counts_df)
        .groupBy(col(REGION_FILTER).alias("region_name"), "panel")
        .agg(F.sum("rows").alias("panel_rows"))
    )
