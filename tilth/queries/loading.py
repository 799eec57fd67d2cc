"""Cleaning and loading jobs, run on a dataset's source data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tilth.dataset import Dataset
from tilth.jobs import loads, setup
from tilth.jobs.cleaning import FILE_KINDS, Cleaned, clean_lines
from tilth.jobs.rebuild import RawDeliveries, rebuild
from tilth.operators.columns import union_all
from tilth.scratch import new_scratch_database_name, new_scratch_path
from tilth.warehouse.star import HARVESTS, READINGS, REGIONS, WEATHER

_LOAD_NAME = "trial"


def clean_farm_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw farm CSV files and read back the output."""
    return _clean_csv(Dataset(spark, folder), "farms").rows


def clean_crop_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw crop CSV files and read back the output."""
    return _clean_csv(Dataset(spark, folder), "crops").rows


def quarantined_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw CSV lines quarantined during cleaning, with their rejection reasons."""
    dataset = Dataset(spark, folder)
    return union_all(
        _clean_csv(dataset, kind).quarantine.select(lit(kind).alias("file_kind"), "*")
        for kind in FILE_KINDS
    )


def farm_cleaning_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls per column of the cleaned farm file, before and after filling defaults."""
    return _clean_csv(Dataset(spark, folder), "farms").null_counts


def create_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Create the six tables, seed the regions, and list the columns registered in the catalog."""
    regions = Dataset(spark, folder).regions
    warehouse = setup.create_warehouse(
        spark,
        new_scratch_path(spark, "warehouse"),
        regions,
        new_scratch_database_name(spark),
    )
    return setup.describe_tables(warehouse)


def load_dim_farms(spark: SparkSession, folder: str) -> DataFrame:
    """Build the farm dimension from the farm file."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.scratch_warehouse(REGIONS)
    loads.load_farms(warehouse, dataset.farm_file)
    return warehouse.farms.drop("created_at")


def load_dim_crops(spark: SparkSession, folder: str) -> DataFrame:
    """Build the crop profile dimension from the crop file, assigning surrogate keys."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.scratch_warehouse(REGIONS)
    loads.load_crops(warehouse, dataset.crop_file)
    return warehouse.crops.drop("kc_mid_season", "created_at")


def load_fact_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Append the farm file's harvests to the fact table and return the new rows."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.scratch_warehouse(REGIONS, HARVESTS)
    write_result = loads.load_harvests(warehouse, dataset.farm_file, _LOAD_NAME)
    return warehouse.table(HARVESTS).read(write_result.parts).drop("created_at")


def load_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load farms, crop profiles and harvests into an empty warehouse and return the row counts."""
    dataset = Dataset(spark, folder)
    return loads.load_star(
        dataset.scratch_warehouse(REGIONS),
        dataset.farm_file,
        dataset.crop_file,
        _LOAD_NAME,
    )


def load_fact_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Append forecast slots from the landed API responses, continuing the ID sequence; return the new rows."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.scratch_warehouse(REGIONS, WEATHER)
    write_result = loads.load_weather(
        warehouse, dataset.table("weather_replies"), _LOAD_NAME
    )
    return (
        warehouse.table(WEATHER)
        .read(write_result.parts)
        .drop("ingested_at", "fetch_date")
    )


def load_fact_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich and append the sensor messages, continuing the ID sequence; return the new rows."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.scratch_warehouse(REGIONS, READINGS)
    write_result = loads.load_messages(
        warehouse, dataset.table("sensor_feed"), _LOAD_NAME
    )
    return (
        warehouse.table(READINGS)
        .read(write_result.parts)
        .select("msg_id", *READINGS.columns)
    )


def load_json_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Append the JSON Lines loads that have at most two invalid lines and return the loaded lines."""
    dataset = Dataset(spark, folder)
    return loads.load_json_lines(
        dataset.scratch_warehouse(), dataset.table("reading_lines"), _LOAD_NAME
    )


def load_reading_history(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2025, 3, 25, tzinfo=UTC),
) -> DataFrame:
    """Backfill a week of readings from the farm file, at 20-minute intervals from ``start``."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.scratch_warehouse(REGIONS)
    loads.load_history(warehouse, dataset.farm_file, start)
    return warehouse.readings.select(*READINGS.columns).drop("ingested_at")


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Import the stored tables, publish the five views to the catalog, and summarize each using SQL."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.scratch_warehouse(*dataset.stored_names, in_catalog=True)
    loads.load_crops(warehouse, dataset.crop_file)
    setup.publish_views(warehouse)
    return setup.describe_views(warehouse)


def raw_to_zone_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse from raw source data only and query its published zone summary view."""
    dataset = Dataset(spark, folder)
    raw_inputs = RawDeliveries(
        regions=dataset.regions,
        farm_lines=dataset.csv_lines("farms"),
        crop_lines=dataset.csv_lines("crops"),
        weather_replies=dataset.table("weather_replies"),
        sensor_messages=dataset.table("sensor_feed"),
    )
    warehouse = rebuild(
        raw_inputs,
        new_scratch_path(spark, "warehouse"),
        new_scratch_database_name(spark),
    )
    return spark.table(f"{warehouse.database}.vw_zone_summary")


def _clean_csv(dataset: Dataset, kind: str) -> Cleaned:
    return clean_lines(
        dataset.csv_lines(kind),
        new_scratch_path(dataset.spark, f"cleaned-{kind}"),
        FILE_KINDS[kind],
    )
