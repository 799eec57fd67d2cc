"""Maintenance, merge and repair jobs, run on a copy of a dataset's stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, when

from tilth.dataset import Dataset, open_star
from tilth.functions.agronomy import MONITORED_MEASURES
from tilth.jobs import history, maintenance, merges, repairs
from tilth.plans import audits
from tilth.plans.corrections import READING_KEY
from tilth.plans.farms import DAILY_MEASURES
from tilth.plans.forecasts import FORECAST_VALUES, SLOT_KEY
from tilth.scratch import new_scratch_path
from tilth.warehouse.star import FARMS, READINGS, REGIONS, WEATHER


def write_readings_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Write the readings to clustered daily partitions and summarize each written partition."""
    return audits.summarize_reading_partitions(
        Dataset(spark, folder).scratch_warehouse(READINGS).readings
    )


def expire_reading_partitions(
    spark: SparkSession,
    folder: str,
    as_of: date = date(2025, 6, 30),
    keep_days: int = maintenance.RETENTION_DAYS,
) -> DataFrame:
    """Apply the retention policy to the readings and return daily row counts before and after."""
    table = Dataset(spark, folder).scratch_warehouse(READINGS).table(READINGS)
    return maintenance.expire_days(table, as_of, keep_days)


def export_readings_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export the readings as JSON Lines and read back each line with its ID, sensor and timestamps."""
    export_path = maintenance.export_readings(
        open_star(spark, folder).readings, new_scratch_path(spark, "export")
    )
    record_schema = (
        "reading_id bigint, sensor_id string, reading_ts string, ingested_at string"
    )
    return (
        spark.read.text(export_path)
        .select(from_json("value", record_schema).alias("record"), "value")
        .select("record.*", "value")
        .toDF(
            "reading_id",
            "sensor_id",
            "reading_ts_text",
            "ingested_at_text",
            "json_line",
        )
    )


def farm_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily rollup per farm, with a trailing seven-day mean of soil moisture."""
    dataset = Dataset(spark, folder)
    summary = maintenance.roll_up_farm_days(
        dataset.scratch_warehouse(), dataset.readings
    ).read()
    avg_cols = (f"avg_{name}" for name in DAILY_MEASURES)
    return summary.select(
        "farm_id",
        "reading_date",
        "readings",
        "anomaly_count",
        *avg_cols,
        "avg_moisture_7d",
    )


def build_season_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write each region's weekly conditions compared with prior years, using archived and current readings."""
    dataset = Dataset(spark, folder)
    return history.build_season_history(
        dataset.scratch_warehouse(), dataset.table("past_readings"), source=dataset
    ).read()


def upsert_farm_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the farm file into the farm dimension and report the merge action for each farm."""
    dataset = Dataset(spark, folder)
    return merges.merge_farms(
        dataset.scratch_warehouse(REGIONS, FARMS), dataset.farm_file
    ).drop("created_at")


def upsert_current_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the landed API responses into the weather table, keeping the latest forecast per slot."""
    dataset = Dataset(spark, folder)
    merged = merges.merge_forecasts(
        dataset.scratch_warehouse(REGIONS, WEATHER), dataset.table("weather_replies")
    )
    return merged.select(
        *SLOT_KEY, *FORECAST_VALUES, col("ingested_at").alias("issued_at"), "origin"
    )


def merge_late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the sensor messages into the readings table and report the merge action for each reading."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.scratch_warehouse(REGIONS, READINGS)
    table = warehouse.table(READINGS)
    output_cols = (*READING_KEY, "farm_id", *MONITORED_MEASURES, "ingested_at")
    old_parts = table.parts()
    first_new_id = table.ids.next_id()
    changes = merges.merge_messages(warehouse, dataset.table("sensor_feed"))

    # Inserted readings are identified by their new IDs, so only updates need a join.
    parts = table.parts()
    updated = changes.filter(col("merge_action") == "updated")
    action = coalesce(
        "merge_action", when(col("reading_id") >= first_new_id, "inserted")
    ).alias("merge_action")
    rewritten = (
        table.read(parts - old_parts)
        .join(updated, READING_KEY, "left")
        .select(*output_cols, action)
    )
    unchanged = table.read(parts & old_parts).select(*output_cols)
    return rewritten.unionByName(unchanged, allowMissingColumns=True).fillna(
        {"merge_action": "kept"}
    )


def renumber_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated readings with new contiguous IDs and return the new-to-old ID mapping."""
    dataset = Dataset(spark, folder)
    renumbered = repairs.renumber_readings(
        dataset.scratch_warehouse(), dataset.readings
    )
    return renumbered.select(
        col("reading_id").alias("new_id"),
        "old_id",
        "sensor_id",
        "reading_ts",
        "ingested_at",
    )


def repair_flat_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Spread readings loaded with the same timestamp over the preceding week; return old and new timestamps."""
    repaired = repairs.repair_flat_timestamps(
        Dataset(spark, folder).scratch_warehouse(READINGS)
    )
    return repaired.select(
        "reading_id", "sensor_id", "old_ts", col("reading_ts").alias("new_ts")
    )
