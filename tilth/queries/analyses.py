"""Analyses of outliers, sensors, forecasts, farms and yields."""

from pyspark.sql import DataFrame, SparkSession

from tilth.dataset import Dataset, open_star
from tilth.plans import farms, forecasts, outliers, sensors, yields
from tilth.sources.weather_replies import forecast_slots, parse_replies


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find sensor values outside the IQR fences of their measure."""
    return outliers.find_iqr_outliers(open_star(spark, folder).readings)


def approx_iqr_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute anomaly thresholds per region and crop from approximate quartiles of the full history."""
    star = open_star(spark, folder)
    return outliers.compute_approximate_fences(star.readings, star.regions)


def settled_iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Compute regional IQR fences from noisy raw messages, iteratively removing outliers until none remain."""
    dataset = Dataset(spark, folder)
    return outliers.compute_iterative_fences(
        dataset.table("sensor_feed"), dataset.regions
    )


def severity_rule_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Report where the anomaly flag, the log severity and the dashboard severity disagree."""
    return outliers.compare_severity_rules(open_star(spark, folder).readings)


def anomaly_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group each sensor's consecutive flagged readings into episodes, so that one fault raises one alert."""
    return sensors.find_anomaly_episodes(open_star(spark, folder).readings)


def sensor_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find reporting gaps relative to each sensor's usual reporting interval."""
    return sensors.find_reporting_gaps(open_star(spark, folder).readings)


def sensor_weather_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sensor readings with forecasts per region and day."""
    star = open_star(spark, folder)
    return forecasts.compare_daily_weather(star.readings, star.weather, star.regions)


def sensor_forecast_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each sensor with the forecasts in effect at reading time to detect miscalibration."""
    star = open_star(spark, folder)
    return forecasts.sensor_bias(star.readings, star.weather)


def forecast_error_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Compute temperature forecast error against sensor readings by lead time."""
    dataset = Dataset(spark, folder)
    slots = forecast_slots(parse_replies(dataset.table("weather_replies")))
    return forecasts.forecast_error_by_lead_time(
        slots, dataset.readings, dataset.regions
    )


def irrigation_demand_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Report each farm's daily water loss, minimum soil moisture and forecast rainfall."""
    star = open_star(spark, folder)
    return forecasts.irrigation_demand(star.readings, star.weather, star.regions)


def crop_range_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Report readings outside the crop's ideal regional ranges, per farm and crop."""
    star = open_star(spark, folder)
    return farms.crop_range_compliance(star.readings, star.crops)


def approx_active_farms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of active farms per region, by day and over the trailing week."""
    star = open_star(spark, folder)
    return farms.active_farms(star.readings, star.regions)


def anomaly_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster neighbouring stressed farms into hotspots to distinguish area-wide stress from sensor faults."""
    star = open_star(spark, folder)
    return farms.find_anomaly_hotspots(star.readings, star.farms)


def season_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each season's yield with the conditions measured between sowing and harvest."""
    star = open_star(spark, folder)
    return yields.season_conditions(star.harvests, star.readings)


def yield_by_practice(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate yield by crop, irrigation type and fertilizer type."""
    star = open_star(spark, folder)
    return yields.yield_by_practice(star.harvests, star.farms, star.regions)


def yield_season_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the season-over-season yield change per farm and crop."""
    return yields.yield_change_by_season(open_star(spark, folder).harvests)
