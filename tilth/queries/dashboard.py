"""Dashboard panels and KPI reports.

``region`` filters the results to a single region by name. ``period`` filters the readings to a time range.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tilth.dataset import Dataset, open_star
from tilth.jobs import dashboard
from tilth.plans import panels, yields
from tilth.plans.regions import ALL_REGIONS, RegionScope, single_region_scope
from tilth.warehouse.star import FARMS, READINGS, REGIONS, Period, StarSchema

_LAST_WEEK = Period(datetime(2025, 6, 22, 12), datetime(2025, 6, 29, 12))


def kpi_strip(
    spark: SparkSession,
    folder: str,
    region: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Compute KPI means and the anomaly count over each farm's latest readings, plus the mean yield."""
    star = open_star(spark, folder)
    return panels.kpi_strip(
        star.readings_in(period),
        star.farms,
        star.regions,
        star.harvests,
        _resolve_scope(star, region),
    )


def zone_health(
    spark: SparkSession,
    folder: str,
    region: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Summarize yield, vegetation index and soil moisture for each region's dashboard card."""
    star = open_star(spark, folder)
    return panels.zone_health(
        star.readings_in(period),
        star.regions,
        star.harvests,
        _resolve_scope(star, region),
    )


def sensor_trend(
    spark: SparkSession,
    folder: str,
    region: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Compute hourly mean temperature and humidity."""
    star = open_star(spark, folder)
    return panels.sensor_trend(star.readings_in(period), _resolve_scope(star, region))


def yield_by_crop_region(
    spark: SparkSession, folder: str, region: str | None = None
) -> DataFrame:
    """Compute mean yield per crop and region."""
    star = open_star(spark, folder)
    return panels.yield_by_crop_region(
        star.harvests, star.farms, star.regions, _resolve_scope(star, region)
    )


def moisture_grid(
    spark: SparkSession,
    folder: str,
    region: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Return the latest soil moisture of 50 sensors for the heat map."""
    star = open_star(spark, folder)
    return panels.moisture_grid(star.readings_in(period), _resolve_scope(star, region))


def alert_feed(
    spark: SparkSession,
    folder: str,
    region: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Return the latest 20 flagged readings, with severity based on the dashboard thresholds."""
    star = open_star(spark, folder)
    return panels.alert_feed(
        star.readings_in(period), star.regions, _resolve_scope(star, region)
    )


def npk_vs_optimal(
    spark: SparkSession, folder: str, region: str | None = None
) -> DataFrame:
    """Compare measured and ideal nitrogen, phosphorus and potassium per crop."""
    dataset = Dataset(spark, folder)
    return panels.npk_vs_optimal(
        dataset.table("soil_tests"), dataset.crops, _resolve_scope(dataset, region)
    )


def zone_sensor_summary(
    spark: SparkSession,
    folder: str,
    region: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Compute mean temperature, humidity, moisture and rainfall per region."""
    star = open_star(spark, folder)
    return panels.zone_sensor_summary(
        star.readings_in(period), star.regions, _resolve_scope(star, region)
    )


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Write all eight panels for every region filter value and return their row counts."""
    dataset = Dataset(spark, folder)
    return dashboard.refresh_dashboard(
        dataset.scratch_warehouse(), dataset.table("soil_tests"), source=dataset
    )


def dashboard_period_report(
    spark: SparkSession,
    folder: str,
    region: str | None = None,
    period: Period = _LAST_WEEK,
) -> DataFrame:
    """Build a period-over-period report per region from date-partitioned readings."""
    star = open_star(spark, folder)
    warehouse = (
        star.scratch_warehouse(REGIONS, FARMS, READINGS)
        if isinstance(star, Dataset)
        else star
    )
    return dashboard.period_report(warehouse, period, region)


def overall_kpis(
    spark: SparkSession, folder: str, region: str | None = None
) -> DataFrame:
    """Compute mean yield and growing conditions across the farm file."""
    farm_file = Dataset(spark, folder).farm_file
    return yields.overall_kpis(
        farm_file if region is None else farm_file.filter(col("region_name") == region)
    )


def yield_rank_by_crop(
    spark: SparkSession, folder: str, region: str | None = None
) -> DataFrame:
    """Rank crops by mean yield."""
    star = open_star(spark, folder)
    return yields.rank_crops(_resolve_scope(star, region).select(star.harvests))


def yield_rank_by_region(
    spark: SparkSession, folder: str, region: str | None = None
) -> DataFrame:
    """Rank regions by mean yield."""
    star = open_star(spark, folder)
    return yields.rank_regions(
        _resolve_scope(star, region).select(star.harvests), star.regions
    )


def _resolve_scope(star: StarSchema, region: str | None) -> RegionScope:
    return ALL_REGIONS if region is None else single_region_scope(star.regions, region)
