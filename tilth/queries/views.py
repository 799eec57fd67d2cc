"""Analytical views. The optional ``period`` filters the readings to a time range."""

from pyspark.sql import DataFrame, SparkSession

from tilth.dataset import open_star
from tilth.plans import views
from tilth.warehouse.star import Period


def vw_latest_readings(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Return each farm's latest readings with its irrigation type, fertilizer type and region."""
    star = open_star(spark, folder)
    return views.latest_readings(star.readings_in(period), star.farms, star.regions)


def vw_zone_summary(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Summarize active farms, mean conditions, anomalies and reading-weighted yield per region."""
    star = open_star(spark, folder)
    return views.zone_summary(star.readings_in(period), star.regions, star.harvests)


def vw_anomaly_log(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Return every flagged reading with its region and severity."""
    star = open_star(spark, folder)
    return views.anomaly_log(star.readings_in(period), star.regions)


def vw_anomaly_log_recent(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Return the latest 500 rows of the anomaly log."""
    star = open_star(spark, folder)
    return views.recent_anomalies(star.readings_in(period), star.regions)


def anomaly_log_by_severity(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Return the full anomaly log sorted for triage: most severe first, then most recent."""
    star = open_star(spark, folder)
    return views.anomalies_by_severity(star.readings_in(period), star.regions)


def vw_yield_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each harvest with its farm's practices and its crop's ideal nutrients and pH."""
    star = open_star(spark, folder)
    return views.yield_analysis(star.harvests, star.regions, star.farms, star.crops)


def vw_sensor_weather(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Join each reading to every forecast slot for the same region and day."""
    star = open_star(spark, folder)
    return views.join_sensor_weather(
        star.readings_in(period), star.regions, star.weather
    )
