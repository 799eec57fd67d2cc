"""Explicit schemas for the source data. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(**columns: DataType | tuple[DataType, str]) -> StructType:
    """Build a schema from ``name=type`` or ``name=(type, description)`` arguments."""
    return StructType(
        [
            (
                StructField(name, spec[0], metadata={"comment": spec[1]})
                if isinstance(spec, tuple)
                else StructField(name, spec)
            )
            for name, spec in columns.items()
        ]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    return StructType([field for field in schema if field.name not in names])


# Sensor measurement columns.
MEASURES = (
    "soil_moisture_pct",
    "soil_ph",
    "temperature_c",
    "humidity_pct",
    "rainfall_mm",
    "sunlight_hours",
    "pesticide_usage_ml",
    "ndvi_index",
)
_MEASURE_TYPES = dict.fromkeys(MEASURES, DOUBLE)

# Crop sample features that describe the ideal soil and climate.
CROP_FEATURES = ("n", "p", "k", "temperature", "humidity", "soil_ph", "rainfall")


def _farm_columns(date: DataType, time: DataType) -> dict[str, DataType]:
    return dict(
        farm_id=STRING,
        sensor_id=STRING,
        region_name=STRING,
        crop_type=STRING,
        **_MEASURE_TYPES,
        yield_kg_per_hectare=DOUBLE,
        sowing_date=date,
        harvest_date=date,
        total_days=BIGINT,
        irrigation_type=STRING,
        fertilizer_type=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
        recorded_at=time,
        crop_disease_status=STRING,
    )


_CROP_COLUMNS = dict(
    **dict.fromkeys(CROP_FEATURES, DOUBLE), crop_label=STRING, region_name=STRING
)

# Farm files have one row per field and season; crop files have one row per sample. Both start with
# the source row number. Farm file dates are unvalidated strings until the file is cleaned.
FARM_FILE = struct(src_row=BIGINT, **_farm_columns(date=STRING, time=STRING))
CROP_FILE = struct(src_row=BIGINT, **_CROP_COLUMNS)
CLEANED_FARMS = struct(line_id=BIGINT, **_farm_columns(date=DATE, time=TIMESTAMP))
CLEANED_CROPS = struct(line_id=BIGINT, **_CROP_COLUMNS)

# A raw, unprocessed sensor message.
SENSOR_MESSAGE = struct(
    msg_id=BIGINT,
    farm_id=STRING,
    sensor_id=STRING,
    crop_type=STRING,
    region_name=STRING,
    reading_ts=TIMESTAMP,
    **_MEASURE_TYPES,
    received_at=TIMESTAMP,
)

# A reading with clamped values and an ID but no derived columns, used for JSON loads and exports.
READING_RECORD = struct(
    reading_id=BIGINT,
    farm_id=STRING,
    sensor_id=STRING,
    crop_type=STRING,
    region_id=BIGINT,
    region_name=STRING,
    reading_ts=TIMESTAMP,
    **_MEASURE_TYPES,
    ingested_at=TIMESTAMP,
)

# The forecast and UV payloads returned by the weather API for one region and fetch time.
WEATHER_REPLY = struct(
    reply_id=BIGINT,
    region_id=BIGINT,
    fetched_at=TIMESTAMP,
    forecast_json=STRING,
    uv_json=STRING,
)

SOIL_TEST = struct(
    test_id=BIGINT,
    farm_id=STRING,
    region_id=BIGINT,
    crop_type=STRING,
    sampled_on=DATE,
    n=DOUBLE,
    p=DOUBLE,
    k=DOUBLE,
)

# Raw text files landed as tables, one row per line.
CSV_LINE = struct(line_id=BIGINT, file_id=BIGINT, file_kind=STRING, line_text=STRING)
JSON_LINE = struct(line_id=BIGINT, load_id=BIGINT, line_text=STRING)
