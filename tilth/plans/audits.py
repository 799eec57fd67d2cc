"""Data quality checks on stored tables: key constraints, orphan records, coverage and freshness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    datediff,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tilth.operators.columns import union_all
from tilth.operators.selection import get_latest_rows
from tilth.plans.regions import with_region_name
from tilth.warehouse.star import WEATHER, StarSchema

PREVIEW_ROWS = 10


def count_key_violations(star: StarSchema) -> DataFrame:
    """Count the rows that violate each declared primary and foreign key.

    Rows are aggregated by key first, so even a hot key contributes only one row to the join.
    """
    table_names = star.stored_names
    tables = {table: star.read(table) for table in table_names}

    def summarize_violations(
        table, constraint_type: str, column: str, parent, violations: DataFrame
    ) -> DataFrame:
        return violations.agg(
            lit(table_names[table]).alias("table_name"),
            lit(constraint_type).alias("constraint_type"),
            lit(column).alias("column_name"),
            lit(parent and table_names[parent])
            .cast("string")
            .alias("references_table"),
            lit(parent and column).cast("string").alias("references_column"),
            zeroifnull(F.sum("count")).alias("violations"),
        )

    summaries = []
    for table, df in tables.items():
        key = table.primary_key
        invalid_keys = df.groupBy(key).count().filter(isnull(key) | (col("count") > 1))
        summaries.append(
            summarize_violations(table, "PRIMARY KEY", key, None, invalid_keys)
        )
        for parent in table.parents:
            key = parent.primary_key
            orphan_keys = (
                df.groupBy(key)
                .count()
                .join(tables[parent].select(key).distinct(), key, "left_anti")
            )
            summaries.append(
                summarize_violations(table, "FOREIGN KEY", key, parent, orphan_keys)
            )
    return union_all(summaries)


def count_not_null_violations(star: StarSchema) -> DataFrame:
    """Count the nulls in each column declared NOT NULL."""
    return union_all(
        star.read(table)
        .agg(
            lit(name).alias("table_name"),
            *(count_if(isnull(c)).alias(c) for c in table.not_null)
        )
        .unpivot("table_name", list(table.not_null), "column_name", "violations")
        for table, name in star.stored_names.items()
    )


def find_season_length_violations(harvests: DataFrame) -> DataFrame:
    """Return harvests that fail ``days_check``, with the season length implied by their dates and the likely cause."""
    computed_days = datediff("harvest_date", "sowing_date").cast("bigint")
    failure_reason = (
        when(computed_days.isNull(), "date missing")
        .when(computed_days < 0, "dates reversed")
        .when(isnull("total_days"), "length missing")
        .otherwise("length differs")
    )
    report_cols = ("yield_id", "farm_id", "sowing_date", "harvest_date", "total_days")
    violations = harvests.filter(col("days_check") == 0)
    return violations.select(
        *report_cols, computed_days.alias("dated_days"), failure_reason.alias("problem")
    )


def orphan_readings(readings: DataFrame, farms: DataFrame) -> DataFrame:
    """Summarise readings per unregistered farm. Readings with a null ``farm_id`` form one group."""
    return (
        readings.groupBy("farm_id")
        .agg(count("*").alias("orphan_readings"), *time_range("reading_ts"))
        .join(farms.select("farm_id").distinct(), "farm_id", "left_anti")
    )


def time_range(time_col: str) -> tuple[Column, Column]:
    return F.min(time_col).alias("first_ts"), F.max(time_col).alias("last_ts")


def count_farms_per_region(farms: DataFrame, regions: DataFrame) -> DataFrame:
    """Count farm registry rows per known region, sorted by region name."""
    counts = farms.groupBy("region_id").agg(count("*").alias("farms"))
    return (
        with_region_name(counts, regions)
        .select("region_name", "farms")
        .orderBy("region_name")
    )


def regions_without_farms(regions: DataFrame, farms: DataFrame) -> DataFrame:
    return regions.join(farms.select("region_id").distinct(), "region_id", "left_anti")


def count_missing_profiles(
    crops: DataFrame, regions: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Count the known regions without a profile for each crop in ``crops`` or ``expected``."""
    profiles = crops.select("crop_type", "region_id")
    if expected is not None:
        profiles = profiles.unionByName(
            expected.select("crop_type"), allowMissingColumns=True
        )
    return profiles.groupBy("crop_type").agg(
        (regions.count() - count("region_id")).alias("missing_regions")
    )


def crop_coverage(crops: DataFrame) -> DataFrame:
    """Count regional profiles per crop, sorted by crop type."""
    return (
        crops.groupBy("crop_type").agg(count("*").alias("regions")).orderBy("crop_type")
    )


def weather_coverage(weather: DataFrame) -> DataFrame:
    """Return a one-row summary of the weather table's row count, time range, freshness and region count."""
    return weather.agg(
        count("*").alias("total_rows"),
        F.min("fetch_ts").alias("earliest_forecast"),
        F.max("fetch_ts").alias("latest_forecast"),
        F.max("ingested_at").alias("last_ingested"),
        countDistinct("fetch_date").alias("forecast_days"),
        countDistinct("region_name").alias("regions"),
    )


def summarize_reading_partitions(readings: DataFrame) -> DataFrame:
    """Return the row count, flagged row count and time range of each daily partition."""
    return readings.groupBy("reading_date").agg(
        count("*").alias("total_rows"),
        F.sum("anomaly_flag").alias("flagged_rows"),
        *time_range("reading_ts")
    )


def preview_latest_readings(
    readings: DataFrame, limit: int = PREVIEW_ROWS
) -> DataFrame:
    preview_df = readings.select(
        "reading_id",
        "reading_ts",
        "farm_id",
        "crop_type",
        "soil_moisture_pct",
        "temperature_c",
        "anomaly_flag",
    )
    return get_latest_rows(preview_df, limit, "reading_ts", "reading_id")


def preview_latest_forecasts(
    weather: DataFrame, limit: int = PREVIEW_ROWS
) -> DataFrame:
    return get_latest_rows(
        weather.select(*WEATHER.layout.schema.names), limit, "fetch_ts", "weather_id"
    )
