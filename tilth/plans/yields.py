"""Crop yield reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    countDistinct,
    lag,
    try_divide,
    year,
    zeroifnull,
)

from tilth.functions.means import pooled_mean, weighted_mean
from tilth.operators.joins import join_lookup
from tilth.operators.quantiles import quantile, rank_values
from tilth.operators.selection import deduplicate_rows
from tilth.plans.dimensions import PRACTICES
from tilth.plans.farms import DAILY_MEASURES, aggregate_farm_days
from tilth.plans.regions import filter_known_regions, with_region_name


def overall_kpis(farm_file: DataFrame) -> DataFrame:
    """Return one row with the mean yield and growing conditions of the deduplicated farm file."""
    return deduplicate_rows(farm_file, "src_row").agg(
        count("*").alias("survey_rows"),
        countDistinct("farm_id").alias("farms"),
        avg("yield_kg_per_hectare").alias("avg_yield"),
        avg("ndvi_index").alias("avg_ndvi"),
        avg("soil_moisture_pct").alias("avg_moisture"),
        avg("temperature_c").alias("avg_temp"),
        avg("humidity_pct").alias("avg_humidity"),
        avg("soil_ph").alias("avg_ph"),
    )


def rank_crops(harvests: DataFrame) -> DataFrame:
    return _rank_by_yield(harvests, "crop_type")


def rank_regions(harvests: DataFrame, regions: DataFrame) -> DataFrame:
    return _rank_by_yield(with_region_name(harvests, regions), "region_name")


def _rank_by_yield(harvests: DataFrame, group_key: str) -> DataFrame:
    avg_yields = (
        harvests.dropna(subset=[group_key, "yield_kg_per_ha"])
        .groupBy(group_key)
        .agg(
            count("*").alias("harvest_rows"), avg("yield_kg_per_ha").alias("avg_yield")
        )
    )
    # The unpartitioned window holds only one row per crop or region. Round first so that
    # floating-point summation order cannot break a tie.
    rank = F.rank().over(Window.orderBy(F.round("avg_yield", 6).desc()))
    return avg_yields.withColumn("yield_rank", rank.cast("bigint"))


def yield_by_practice(
    harvests: DataFrame, farms: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute mean and median yield per crop, irrigation and fertilizer, and the ratio to the crop mean."""
    farm_practices = farms.groupBy("farm_id", *PRACTICES).agg(
        count("*").alias("registrations")
    )
    yields = filter_known_regions(harvests, regions).select(
        "farm_id", "crop_type", "yield_kg_per_ha"
    )
    group_keys = ["crop_type", *PRACTICES]
    practice_stats = (
        rank_values(
            join_lookup(yields, farm_practices, ["farm_id"]),
            group_keys,
            "yield_kg_per_ha",
            "registrations",
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("copies").alias("harvest_rows"),
            weighted_mean("value", "copies").alias("avg_yield"),
            quantile(0.5).alias("median_yield"),
        )
    )
    window = Window.partitionBy("crop_type")
    crop_mean = F.sum(col("avg_yield") * col("harvest_rows")).over(window) / F.sum(
        "harvest_rows"
    ).over(window)
    return practice_stats.withColumn(
        "ratio_to_crop", try_divide("avg_yield", crop_mean)
    )


def yield_change_by_season(harvests: DataFrame) -> DataFrame:
    """Compare annual mean yield per farm and crop with the most recent prior year the farm grew that crop."""
    annual_yields = (
        harvests.dropna(
            subset=["farm_id", "crop_type", "harvest_date", "yield_kg_per_ha"]
        )
        .groupBy(
            "farm_id",
            "crop_type",
            year("harvest_date").cast("bigint").alias("harvest_year"),
        )
        .agg(avg("yield_kg_per_ha").alias("avg_yield"))
    )
    window = Window.partitionBy("farm_id", "crop_type").orderBy("harvest_year")
    return (
        annual_yields.withColumn("previous_year", lag("harvest_year").over(window))
        .withColumn("previous_yield", lag("avg_yield").over(window))
        .withColumn("yield_ratio", try_divide("avg_yield", "previous_yield"))
    )


def join_season_days(
    seasons: DataFrame, farm_days: DataFrame, how: str, end_date: Column
) -> DataFrame:
    """Range-join each season to its farm's ``aggregate_farm_days`` rows from sowing through ``end_date``.

    Both sides are unique by farm and dates, so the rows per join key are bounded by the date range,
    regardless of how many harvests and readings a farm has.
    """
    same_farm = col("farm_id") == col("_measured_farm")
    in_season = col("reading_date").between(col("sowing_date"), end_date)
    daily_stats = farm_days.withColumnRenamed("farm_id", "_measured_farm")
    return seasons.join(daily_stats, same_farm & in_season, how).drop("_measured_farm")


def season_conditions(harvests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each season's mean yield with the farm's readings aggregated from sowing through harvest."""
    season_key = ["farm_id", "sowing_date", "harvest_date"]
    seasons = (
        harvests.dropna(subset=season_key)
        .groupBy(*season_key)
        .agg(avg("yield_kg_per_ha").alias("avg_yield"))
    )
    return (
        join_season_days(
            seasons, aggregate_farm_days(readings), "left", col("harvest_date")
        )
        .groupBy(*season_key)
        .agg(
            F.max("avg_yield").alias("avg_yield"),
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("readings", "anomaly_count")
            ),
            *(pooled_mean(name).alias(f"avg_{name}") for name in DAILY_MEASURES),
        )
    )
