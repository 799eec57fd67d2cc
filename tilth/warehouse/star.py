"""The star schema: three dimension tables and three fact tables. Keys are declared and audited, not enforced."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tilth.functions.temporal import as_utc
from tilth.schemas import BIGINT, DATE, DOUBLE, STRING, TIMESTAMP, struct
from tilth.warehouse.layout import Layout


class MissingTableError(LookupError):
    """Raised when a required table is missing or unreadable."""


class Period(NamedTuple):
    """The half-open time interval ``[start, end)``. Naive datetimes are treated as UTC."""

    start: datetime = datetime(1900, 1, 1)
    end: datetime = datetime(9999, 1, 1)

    @property
    def previous(self) -> "Period":
        """The immediately preceding period of the same length."""
        start, end = as_utc(self.start), as_utc(self.end)
        return Period(start - (end - start), start)


@dataclass(frozen=True, eq=False)
class StarTable:
    """A fact or dimension table, with a foreign key to the primary key of each table in ``parents``."""

    name: str
    primary_key: str
    parents: tuple["StarTable", ...]
    not_null: tuple[str, ...]
    layout: Layout
    helper_columns: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The declared columns, excluding helper columns used only for storage or lineage."""
        return [
            name for name in self.layout.schema.names if name not in self.helper_columns
        ]

    @property
    def layout_with_keys(self) -> Layout:
        """The layout with constraints recorded as table properties, since Parquet tables do not support keys."""
        table_properties = {
            "primary_key": self.primary_key,
            "foreign_keys": ",".join(
                f"{parent.name}.{parent.primary_key}" for parent in self.parents
            ),
            "not_null": ",".join(self.not_null),
            "helper_columns": ",".join(self.helper_columns),
        }
        return replace(self.layout, properties=table_properties)


def _range_columns(prefix: str, description: str) -> dict:
    return {
        f"{prefix}_min": (DOUBLE, f"Lowest {description}"),
        f"{prefix}_max": (DOUBLE, f"Highest {description}"),
    }


def _nutrient_columns(prefix: str, nutrient: str) -> dict:
    return {
        f"{prefix}_avg": (DOUBLE, f"Mean {nutrient}, kg/ha"),
        **_range_columns(prefix, f"{nutrient}, kg/ha"),
    }


_LOAD_TIME = (TIMESTAMP, "When the row was loaded")
_REGION_ID = (BIGINT, "The region; null if its name is not listed")

REGIONS = StarTable(
    name="dim_regions",
    primary_key="region_id",
    parents=(),
    not_null=("region_id", "region_name", "latitude", "longitude"),
    layout=Layout(
        description="The hand-kept list of growing regions",
        id_column="region_id",
        schema=struct(
            region_id=(BIGINT, "Number of the region"),
            region_name=(STRING, "The name that deliveries must use, exactly"),
            latitude=(
                DOUBLE,
                "Latitude of the centre, for which the weather is fetched",
            ),
            longitude=(DOUBLE, "Longitude of the centre"),
            climate_zone=(STRING, "Prevailing climate"),
            created_at=_LOAD_TIME,
        ),
    ),
)

FARMS = StarTable(
    name="dim_farms",
    primary_key="farm_id",
    parents=(REGIONS,),
    not_null=("farm_id",),
    layout=Layout(
        description="Registered farms with their position and practices",
        schema=struct(
            farm_id=(STRING, "The farm's own identifier"),
            region_id=_REGION_ID,
            latitude=(DOUBLE, "Latitude of the farm"),
            longitude=(DOUBLE, "Longitude of the farm"),
            irrigation_type=(STRING, "How the farm waters; Unknown if it did not say"),
            fertilizer_type=(STRING, "What kind of fertilizer the farm uses"),
            created_at=_LOAD_TIME,
        ),
    ),
)

CROPS = StarTable(
    name="dim_crops",
    primary_key="crop_id",
    parents=(REGIONS,),
    not_null=("crop_id", "crop_type"),
    layout=Layout(
        description="The conditions in which a crop thrives in a region, summarised from samples",
        id_column="crop_id",
        schema=struct(
            crop_id=(BIGINT, "Number of the profile"),
            crop_type=(STRING, "Name of the crop, in title case"),
            region_id=_REGION_ID,
            **_nutrient_columns("n", "nitrogen"),
            **_nutrient_columns("p", "phosphorus"),
            **_nutrient_columns("k", "potassium"),
            **_range_columns("ideal_temp", "air temperature, degrees Celsius"),
            **_range_columns("ideal_humidity", "relative humidity, percent"),
            **_range_columns("ideal_ph", "soil pH"),
            **_range_columns("ideal_rainfall", "rainfall, mm"),
            kc_mid_season=(
                DOUBLE,
                "Crop coefficient at mid-season; no delivery supplies it",
            ),
            created_at=_LOAD_TIME,
        ),
    ),
)

READINGS = StarTable(
    name="fact_sensor_readings",
    primary_key="reading_id",
    parents=(FARMS, REGIONS),
    not_null=("reading_id", "ingested_at"),
    helper_columns=("msg_id",),
    layout=Layout(
        description="Every sensor reading, clamped, rounded and flagged",
        id_column="reading_id",
        time_column="reading_ts",
        day_column="reading_date",
        cluster_by=["region_id", "crop_type", "anomaly_flag"],
        schema=struct(
            reading_id=(BIGINT, "Running number of the reading"),
            farm_id=(STRING, "The farm that sent it"),
            sensor_id=(STRING, "The sensor that took it"),
            crop_type=(STRING, "The crop in the field, spelled as sent"),
            region_id=(BIGINT, "The region; 0 if its name is not listed"),
            region_name=(STRING, "The region's name as sent"),
            reading_ts=(TIMESTAMP, "When it was measured, to the second"),
            soil_moisture_pct=(DOUBLE, "Water in the soil, percent by volume"),
            soil_ph=(DOUBLE, "Acidity of the soil"),
            temperature_c=(DOUBLE, "Air temperature, degrees Celsius"),
            humidity_pct=(DOUBLE, "Relative humidity, percent"),
            rainfall_mm=(DOUBLE, "Rain so far this season, mm"),
            sunlight_hours=(DOUBLE, "Hours of sunlight per day"),
            pesticide_usage_ml=(DOUBLE, "Pesticide applied, ml per hectare"),
            ndvi_index=(DOUBLE, "Vegetation index; higher is healthier"),
            et0_computed=(
                DOUBLE,
                "Evapotranspiration index from temperature and sunlight",
            ),
            anomaly_moisture=(
                BIGINT,
                "1 if the soil moisture is outside its normal range",
            ),
            anomaly_temp=(BIGINT, "1 if the temperature is outside its normal range"),
            anomaly_humidity=(BIGINT, "1 if the humidity is outside its normal range"),
            anomaly_flag=(BIGINT, "1 if any of the three is"),
            ingested_at=(TIMESTAMP, "When the reading arrived"),
            msg_id=(BIGINT, "The sensor message it came from, if any"),
        ),
    ),
)

HARVESTS = StarTable(
    name="fact_yield",
    primary_key="yield_id",
    parents=(FARMS, REGIONS),
    not_null=("yield_id", "created_at"),
    layout=Layout(
        description="The harvest of each farm and season",
        id_column="yield_id",
        schema=struct(
            yield_id=(BIGINT, "Running number of the harvest"),
            farm_id=(STRING, "The farm that reported it"),
            crop_type=(STRING, "The crop, spelled as reported"),
            region_id=_REGION_ID,
            region_name=(STRING, "The region's name as reported"),
            sowing_date=(DATE, "First day of the season"),
            harvest_date=(DATE, "Last day of the season"),
            total_days=(BIGINT, "Length of the season as reported"),
            yield_kg_per_ha=(DOUBLE, "Yield, kg per hectare"),
            ndvi_index=(DOUBLE, "Vegetation index at harvest"),
            days_check=(BIGINT, "1 if the reported length agrees with the two dates"),
            created_at=_LOAD_TIME,
        ),
    ),
)

WEATHER = StarTable(
    name="fact_weather_api",
    primary_key="weather_id",
    parents=(REGIONS,),
    not_null=(
        "weather_id",
        "region_id",
        "region_name",
        "api_lat",
        "api_lon",
        "ingested_at",
    ),
    layout=Layout(
        description="Weather forecasts by region, three-hour slot and fetch",
        id_column="weather_id",
        time_column="fetch_ts",
        day_column="fetch_date",
        schema=struct(
            weather_id=(BIGINT, "Running number of the forecast slot"),
            region_id=(BIGINT, "The region it was fetched for"),
            region_name=(STRING, "The region's name at load time"),
            fetch_ts=(TIMESTAMP, "Start of the slot that the forecast is for"),
            temperature_c=(DOUBLE, "Air temperature, degrees Celsius"),
            humidity_pct=(DOUBLE, "Relative humidity, percent"),
            wind_speed_ms=(DOUBLE, "Wind speed, metres per second"),
            rainfall_mm=(DOUBLE, "Rain over the three hours, mm"),
            uv_index=(DOUBLE, "UV index at the time of the fetch"),
            api_lat=(DOUBLE, "Latitude asked for"),
            api_lon=(DOUBLE, "Longitude asked for"),
            ingested_at=_LOAD_TIME,
        ),
    ),
)

# In dependency order: parent tables precede the tables that reference them.
STAR_TABLES = (REGIONS, FARMS, CROPS, READINGS, HARVESTS, WEATHER)


class StarSchema(ABC):
    """Storage-independent DataFrame access to the six tables. Date-partitioned tables include their date column."""

    spark: SparkSession

    @abstractmethod
    def read(self, table: StarTable) -> DataFrame:
        """Read ``table`` as a DataFrame. Raise ``MissingTableError`` if it does not exist."""

    @property
    @abstractmethod
    def stored_names(self) -> dict[StarTable, str]:
        """A mapping from each stored table to its physical name."""

    def readings_between(self, start: datetime, end: datetime) -> DataFrame:
        """Return the readings with ``reading_ts`` in ``[start, end)``."""
        return self.readings.filter(
            (col("reading_ts") >= as_utc(start)) & (col("reading_ts") < as_utc(end))
        )

    def readings_in(self, period: Period | None) -> DataFrame:
        """Return the readings in ``period``. If it is None, return all, including those with null timestamps."""
        return self.readings if period is None else self.readings_between(*period)

    @property
    def regions(self) -> DataFrame:
        return self.read(REGIONS)

    @property
    def farms(self) -> DataFrame:
        return self.read(FARMS)

    @property
    def crops(self) -> DataFrame:
        return self.read(CROPS)

    @property
    def readings(self) -> DataFrame:
        return self.read(READINGS)

    @property
    def harvests(self) -> DataFrame:
        return self.read(HARVESTS)

    @property
    def weather(self) -> DataFrame:
        return self.read(WEATHER)
