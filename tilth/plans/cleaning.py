"""Cleaning rules for farm and crop files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tilth.functions.text import capitalize

# Defaults for missing values in a farm file.
FARM_DEFAULTS = {"irrigation_type": "Unknown", "crop_disease_status": "None"}


def fill_farm_defaults(farms: DataFrame) -> DataFrame:
    return farms.fillna(FARM_DEFAULTS)


def capitalize_crop_labels(samples: DataFrame) -> DataFrame:
    return samples.withColumn("crop_label", capitalize(col("crop_label")))
