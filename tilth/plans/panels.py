"""Queries for the eight dashboard panels. Each takes the region filter as a ``RegionScope``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    row_number,
    zeroifnull,
)

from tilth.functions.agronomy import DASHBOARD_SEVERITY, FLAG_COLUMNS, LOG_SEVERITY
from tilth.functions.means import mean_parts, pooled_mean, weighted_mean
from tilth.functions.temporal import HOUR, period_start
from tilth.operators.selection import last_per_key, get_latest_rows, top_rows
from tilth.plans import views
from tilth.plans.dimensions import NUTRIENTS
from tilth.plans.regions import (
    ALL_REGIONS,
    RegionScope,
    filter_known_regions,
    with_region_id,
    with_region_name,
)

GRID_SENSORS = 50
FEED_ALERTS = 20

_SENSOR_MEANS = {
    "temp": "temperature_c",
    "humidity": "humidity_pct",
    "moisture": "soil_moisture_pct",
    "rainfall": "rainfall_mm",
}


def kpi_strip(
    readings: DataFrame,
    farms: DataFrame,
    regions: DataFrame,
    harvests: DataFrame,
    scope: RegionScope = ALL_REGIONS,
) -> DataFrame:
    """Return one row with the means and anomaly count of the latest-readings view, plus the mean yield."""
    metrics = readings.select(
        "farm_id",
        "reading_ts",
        "region_id",
        "anomaly_flag",
        *views.CONDITION_MEASURES.values(),
    )
    latest = filter_known_regions(
        views.newest_per_farm(metrics, _count_farm_registrations(farms)), regions
    )
    # Union the unrelated inputs to avoid a join. The region-only rows ensure regions without data get a result.
    unioned = latest.unionByName(
        harvests.select("region_id", "yield_kg_per_ha"), allowMissingColumns=True
    ).unionByName(regions.select("region_id"), allowMissingColumns=True)
    means = (
        weighted_mean(views.CONDITION_MEASURES[name], "registrations").alias(
            f"avg_{name}"
        )
        for name in ("moisture", "ndvi", "temp", "humidity")
    )
    return (
        scope.select(unioned)
        .groupBy(*scope.keys)
        .agg(
            avg("yield_kg_per_ha").alias("avg_yield"),
            *means,
            zeroifnull(F.sum(col("anomaly_flag") * col("registrations"))).alias(
                "anomaly_count"
            ),
        )
    )


def zone_health(
    readings: DataFrame,
    regions: DataFrame,
    harvests: DataFrame,
    scope: RegionScope = ALL_REGIONS,
) -> DataFrame:
    """Return one card per region with the zone summary's mean yield, NDVI and soil moisture."""
    return zone_cards(views.zone_summary(readings, regions, harvests), regions, scope)


def zone_cards(zones: DataFrame, regions: DataFrame, scope: RegionScope) -> DataFrame:
    """Build ``zone_health`` from a precomputed zone summary."""
    return scope.select(with_region_id(zones, regions)).select(
        *scope.keys, "region_name", "avg_yield", "avg_ndvi", "avg_moisture"
    )


def sensor_trend(readings: DataFrame, scope: RegionScope = ALL_REGIONS) -> DataFrame:
    """Compute mean temperature and humidity per UTC hour."""
    return (
        scope.select(readings.filter(isnotnull("reading_ts")))
        .groupBy(*scope.keys, period_start("reading_ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("readings"),
            avg("temperature_c").alias("avg_temp"),
            avg("humidity_pct").alias("avg_humidity"),
        )
    )


def yield_by_crop_region(
    harvests: DataFrame,
    farms: DataFrame,
    regions: DataFrame,
    scope: RegionScope = ALL_REGIONS,
) -> DataFrame:
    """Compute mean yield per crop and region over the rows of the yield-analysis view."""
    farm_totals = (
        harvests.groupBy("farm_id", "crop_type", "region_id")
        .agg(count("*").alias("harvests"), *mean_parts(crop_yield="yield_kg_per_ha"))
        .join(_count_farm_registrations(farms), "farm_id")
    )
    return (
        scope.select(with_region_name(farm_totals, regions))
        .groupBy(*scope.keys, "crop_type", "region_name")
        .agg(
            F.sum(col("harvests") * col("registrations")).alias("harvest_rows"),
            pooled_mean("crop_yield", weight="registrations").alias("avg_yield"),
        )
    )


def moisture_grid(
    readings: DataFrame, scope: RegionScope = ALL_REGIONS, limit: int = GRID_SENSORS
) -> DataFrame:
    """Return the latest soil moisture for the ``limit`` sensors with the lowest ids."""
    order_cols = ["reading_ts", "reading_id", "soil_moisture_pct", "region_id"]
    valid_readings = readings.dropna(subset=["sensor_id", "reading_ts"]).select(
        "sensor_id", *order_cols
    )
    latest = scope.select(last_per_key(valid_readings, ["sensor_id"], order_cols))
    position = (
        row_number()
        .over(Window.partitionBy(*scope.keys).orderBy("sensor_id"))
        .cast("bigint")
    )
    return top_rows(latest, limit, ["sensor_id"], per=scope.keys).select(
        *scope.keys,
        position.alias("grid_position"),
        "sensor_id",
        "reading_ts",
        "soil_moisture_pct",
    )


def alert_feed(
    readings: DataFrame,
    regions: DataFrame,
    scope: RegionScope = ALL_REGIONS,
    limit: int = FEED_ALERTS,
) -> DataFrame:
    """Return the latest flagged readings, with severity based on the dashboard thresholds."""
    alerts = views.anomaly_log(readings, regions, DASHBOARD_SEVERITY, scope).drop(
        *FLAG_COLUMNS.values()
    )
    return get_latest_rows(alerts, limit, "reading_ts", "reading_id", per=scope.keys)


def npk_vs_optimal(
    soil_tests: DataFrame, crops: DataFrame, scope: RegionScope = ALL_REGIONS
) -> DataFrame:
    """Compare soil test nutrient levels with the ideal levels of the matching crop profiles, per crop."""
    soil_test_totals = soil_tests.groupBy("crop_type", "region_id").agg(
        count("*").alias("tests"), *mean_parts(**{name: name for name in NUTRIENTS})
    )
    comparisons = (
        column
        for name in NUTRIENTS
        for column in (
            pooled_mean(name).alias(f"actual_{name}"),
            weighted_mean(f"{name}_avg", "tests").alias(f"ideal_{name}"),
        )
    )
    return (
        scope.select(soil_test_totals.join(crops, ["crop_type", "region_id"]))
        .groupBy(*scope.keys, "crop_type")
        .agg(F.sum("tests").alias("tests"), *comparisons)
    )


def zone_sensor_summary(
    readings: DataFrame, regions: DataFrame, scope: RegionScope = ALL_REGIONS
) -> DataFrame:
    """Compute mean temperature, humidity, moisture and rainfall per region, weighting readings equally."""
    totals = readings.groupBy("region_id").agg(
        count("*").alias("readings"), *mean_parts(**_SENSOR_MEANS)
    )
    return sensor_means_from_totals(totals, regions, scope)


def sensor_means_from_totals(
    totals: DataFrame, regions: DataFrame, scope: RegionScope
) -> DataFrame:
    """Build ``zone_sensor_summary`` from partial aggregates per region, or per region and farm."""
    return (
        scope.select(with_region_name(totals, regions))
        .groupBy(*scope.keys, "region_name")
        .agg(
            F.sum("readings").alias("readings"),
            *(pooled_mean(name).alias(f"avg_{name}") for name in _SENSOR_MEANS),
        )
    )


def compute_region_metrics(
    readings: DataFrame, farms: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute sensor means, farm and alert counts, and mean latest moisture per region, even without readings."""
    measures = {name: _SENSOR_MEANS[name] for name in ("temp", "humidity", "moisture")}
    is_flagged = col("anomaly_flag") == 1
    farm_totals = readings.groupBy("region_id", "farm_id").agg(
        count("*").alias("readings"),
        count_if(is_flagged).alias("alerts"),
        count_if(is_flagged & LOG_SEVERITY.is_critical()).alias("critical_alerts"),
        *mean_parts(**measures),
    )
    moisture_readings = readings.select(
        "farm_id", "reading_ts", "region_id", "soil_moisture_pct"
    )
    latest = views.newest_per_farm(
        moisture_readings, _count_farm_registrations(farms)
    ).drop("farm_id")
    unioned = farm_totals.unionByName(latest, allowMissingColumns=True).unionByName(
        regions.select("region_id"), allowMissingColumns=True
    )
    return (
        with_region_name(unioned, regions)
        .groupBy("region_name")
        .agg(
            zeroifnull(F.sum("readings")).alias("readings"),
            count("farm_id").alias("active_farms"),
            *(pooled_mean(name).alias(f"avg_{name}") for name in measures),
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("alerts", "critical_alerts")
            ),
            weighted_mean("soil_moisture_pct", "registrations").alias(
                "latest_moisture"
            ),
        )
    )


def _count_farm_registrations(farms: DataFrame) -> DataFrame:
    """Count registry rows per farm. Panels use the count as a weight to match the join fan-out in the views."""
    return farms.groupBy("farm_id").agg(count("*").alias("registrations"))
