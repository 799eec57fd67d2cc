"""Data quality queries: source data profiles and audits of the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tilth.dataset import Dataset, open_star
from tilth.functions.text import title_case
from tilth.jobs import verification
from tilth.operators.selection import deduplicate_rows
from tilth.plans import audits, json_loads, profiling
from tilth.sources.json_lines import parse_reading_lines
from tilth.sources.weather_replies import parse_replies, rejected_replies

# Columns of each source table that are expected to have low cardinality.
_CATEGORICAL_COLUMNS = {
    "farm_survey": (
        "crop_type",
        "sensor_id",
        "region_name",
        "fertilizer_type",
        "irrigation_type",
        "crop_disease_status",
    ),
    "crop_samples": ("crop_label", "region_name"),
}

# The crop name column of each table.
_CROP_COLUMNS = {
    "sensor_readings": "crop_type",
    "harvests": "crop_type",
    "farm_survey": "crop_type",
    "crop_samples": "crop_label",
}


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the data type and missing values of every column in the farm file, crop file and sensor feed."""
    dataset = Dataset(spark, folder)
    table_names = ("farm_survey", "crop_samples", "sensor_feed")
    return profiling.profile_nulls({name: dataset.table(name) for name in table_names})


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for every numeric column of the deduplicated farm file."""
    return profiling.describe_numeric(
        deduplicate_rows(Dataset(spark, folder).farm_file, "src_row").drop("src_row")
    )


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count categorical value frequencies in the farm and crop files to expose inconsistent spellings."""
    dataset = Dataset(spark, folder)
    tables = {
        name: dataset.table(name).select(*columns)
        for name, columns in _CATEGORICAL_COLUMNS.items()
    }
    return profiling.count_value_frequencies(tables)


def standardize_crop_names(spark: SparkSession, folder: str) -> DataFrame:
    """Map every crop spelling in every source to the standardized name to use as a join key."""
    dataset = Dataset(spark, folder)
    crop_names = {
        name: dataset.table(name).select(column)
        for name, column in _CROP_COLUMNS.items()
    }
    return profiling.profile_crop_spellings(crop_names, profiled_in=["crop_samples"])


def rejected_weather_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Return weather API responses that contain no forecast, with the reason reported by the API."""
    return rejected_replies(
        parse_replies(Dataset(spark, folder).table("weather_replies"))
    )


def weather_reply_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compare forecast slots received with the 40 expected per response, by region and fetch date."""
    return profiling.profile_reply_completeness(
        parse_replies(Dataset(spark, folder).table("weather_replies"))
    )


def json_load_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid and invalid lines per JSON Lines load and check each load against its error threshold."""
    return json_loads.outcomes(
        parse_reading_lines(Dataset(spark, folder).table("reading_lines"))
    )


def clamped_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find sensors that send values outside the instrument range, which ingestion would silently clamp."""
    return profiling.profile_clamped_values(Dataset(spark, folder).table("sensor_feed"))


def verify_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Run the post-load checks on row counts, orphans and coverage, and report pass or fail for each."""
    star = open_star(spark, folder)
    sampled_crops = None
    if isinstance(star, Dataset):
        # A crop whose samples all lack a region has no profile, so it is missing from every region.
        labels = star.crop_file.select("crop_label").dropna().distinct()
        sampled_crops = labels.select(title_case(col("crop_label")).alias("crop_type"))
    report = verification.verify(star, sampled_crops)
    verification.log_previews(star)
    return report


def key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report violations of each declared primary and foreign key, and log NOT NULL violations."""
    return verification.audit_keys(open_star(spark, folder))


def not_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls in each column declared NOT NULL."""
    return audits.count_not_null_violations(open_star(spark, folder))


def season_length_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored harvests whose reported season length does not match their dates, with the reason."""
    return audits.find_season_length_violations(open_star(spark, folder).harvests)


def orphan_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find farms that have readings but are missing from the farm dimension."""
    star = open_star(spark, folder)
    return audits.orphan_readings(star.readings, star.farms)


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Report each stored table's row count and the starting ID for its next append."""
    return verification.inventory(open_star(spark, folder))


def farms_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Count registered farms per region."""
    star = open_star(spark, folder)
    return audits.count_farms_per_region(star.farms, star.regions)


def crop_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count regional profiles per crop."""
    return audits.crop_coverage(open_star(spark, folder).crops)


def weather_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the weather table's size, time range, freshness and region coverage."""
    return audits.weather_coverage(open_star(spark, folder).weather)


def newest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten latest readings as a freshness check."""
    return audits.preview_latest_readings(open_star(spark, folder).readings)


def newest_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten forecast slots with the latest forecast times."""
    return audits.preview_latest_forecasts(open_star(spark, folder).weather)
