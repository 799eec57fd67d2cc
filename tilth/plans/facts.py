"""Transformations that build the three fact tables before id assignment, shared by batch and streaming jobs."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tilth.functions.agronomy import (
    INSTRUMENT_RANGES,
    anomaly_flags,
    days_check,
    et0_index,
)
from tilth.functions.numeric import clamp, round_half_even
from tilth.functions.temporal import as_utc, to_micros, parse_date, truncate_to_second
from tilth.operators.ordering import number_rows
from tilth.operators.selection import deduplicate_rows
from tilth.plans.regions import region_lookup, with_region_id
from tilth.schemas import MEASURES

# Region id for readings with an unknown region name. Harvests and farms get null instead.
UNKNOWN_REGION = 0

# Interval and time span of the synthetic timestamps assigned to historical rows that have none.
HISTORY_STEP = timedelta(minutes=20)
HISTORY_SPAN = timedelta(days=7)

_SEASON_DATES = ("sowing_date", "harvest_date")


def with_derived_columns(readings: DataFrame) -> DataFrame:
    """Add the evapotranspiration index and the anomaly flags."""
    et0 = et0_index(col("temperature_c"), col("sunlight_hours"))
    return readings.withColumns({"et0_computed": et0, **anomaly_flags()})


def normalize_measures(raw_readings: DataFrame) -> DataFrame:
    """Clamp and round raw measures, then derive the evapotranspiration index and anomaly flags."""

    def normalize_measure(name: str) -> Column:
        bounds = INSTRUMENT_RANGES.get(name)
        return round_half_even(clamp(col(name), *bounds) if bounds else col(name), 2)

    return with_derived_columns(
        raw_readings.withColumns({name: normalize_measure(name) for name in MEASURES})
    )


def enrich_readings(raw_readings: DataFrame, regions: DataFrame) -> DataFrame:
    """Normalise raw measures and look up the region id by name, defaulting to ``UNKNOWN_REGION``."""
    return with_region_id(normalize_measures(raw_readings), regions).fillna(
        {"region_id": UNKNOWN_REGION}
    )


def readings_from_messages(messages: DataFrame, regions: DataFrame) -> DataFrame:
    """Convert each sensor message to a reading."""
    raw_readings = messages.withColumn("reading_ts", truncate_to_second("reading_ts"))
    return enrich_readings(
        raw_readings.withColumnRenamed("received_at", "ingested_at"), regions
    )


def synthetic_timestamp(
    start: Column, row_index: Column, step: timedelta, span: timedelta
) -> Column:
    """Return ``start`` plus one ``step`` per zero-based ``row_index``, wrapping around at the end of ``span``."""
    if not timedelta(0) < step <= span:
        raise ValueError(f"the step must be positive and at most {span}")
    return timestamp_micros(
        unix_micros(start) + row_index % (span // step) * to_micros(step)
    )


def readings_from_farm_file(
    raw_farms: DataFrame,
    regions: DataFrame,
    start: datetime,
    step: timedelta = HISTORY_STEP,
    span: timedelta = HISTORY_SPAN,
) -> DataFrame:
    """Convert distinct farm file rows to historical readings with ids from 1 and synthetic timestamps."""
    df = deduplicate_rows(raw_farms, "src_row").select(
        "src_row", "farm_id", "sensor_id", "crop_type", "region_name", *MEASURES
    )
    reading_ts = synthetic_timestamp(
        lit(as_utc(start)), col("reading_id") - 1, step, span
    )
    return enrich_readings(
        number_rows(df, ["src_row"], "reading_id").withColumn("reading_ts", reading_ts),
        regions,
    )


def season_date_error() -> Column:
    """Return the error message for a farm file row with an unparseable season date, or null if there is none."""
    return coalesce(
        *(
            when(
                isnotnull(name) & _parse_date_column(name).isNull(),
                f"unreadable {name}",
            )
            for name in _SEASON_DATES
        )
    )


def harvests_from_farm_file(raw_farms: DataFrame, regions: DataFrame) -> DataFrame:
    """Convert distinct farm file rows to harvests, dropping rows with unparseable dates."""
    harvests = (
        deduplicate_rows(raw_farms.filter(season_date_error().isNull()), "src_row")
        .withColumns({name: _parse_date_column(name) for name in _SEASON_DATES})
        .select(
            "src_row",
            "farm_id",
            "crop_type",
            "region_name",
            *_SEASON_DATES,
            "total_days",
            col("yield_kg_per_hectare").alias("yield_kg_per_ha"),
            "ndvi_index",
        )
    )
    return with_region_id(with_days_check(harvests), regions)


def with_days_check(harvests: DataFrame) -> DataFrame:
    check = days_check(col("sowing_date"), col("harvest_date"), col("total_days"))
    return harvests.withColumn("days_check", check)


def _parse_date_column(name: str) -> Column:
    return parse_date(col(name).cast("string"))


def weather_from_slots(slots: DataFrame, regions: DataFrame) -> DataFrame:
    """Add the region name and centre coordinates to forecast slots, dropping slots for unknown regions."""
    centres = region_lookup(regions, "latitude", "longitude")
    return slots.join(centres, "region_id").withColumnsRenamed(
        {"latitude": "api_lat", "longitude": "api_lon"}
    )
