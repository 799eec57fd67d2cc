"""A read-only folder of plain Parquet tables, each at ``<name>.parquet``.

It contains tables from a legacy system and source data that has not been loaded yet. Reports
query it like a warehouse; derived columns and crop profiles are computed on read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tilth import files, schemas
from tilth.functions.temporal import utc_date
from tilth.plans.dimensions import crop_profiles
from tilth.plans.facts import with_days_check, with_derived_columns
from tilth.scratch import new_scratch_database_name, new_scratch_path
from tilth.session import run_concurrently
from tilth.sources.landing import BYTES_PER_BATCH, read_records, stream_records
from tilth.warehouse.star import (
    CROPS,
    FARMS,
    HARVESTS,
    READINGS,
    REGIONS,
    WEATHER,
    MissingTableError,
    StarSchema,
    StarTable,
)
from tilth.warehouse.table import LoadKey
from tilth.warehouse.warehouse import Warehouse

TABLE_SCHEMAS = {
    "farm_regions": REGIONS.layout.schema,
    "farm_registry": FARMS.layout.schema,
    "sensor_readings": schemas.READING_RECORD,
    "past_readings": schemas.READING_RECORD,
    "harvests": schemas.drop_fields(
        HARVESTS.layout.schema, "region_name", "days_check"
    ),
    "weather_slots": WEATHER.layout.schema,
    "soil_tests": schemas.SOIL_TEST,
    "csv_lines": schemas.CSV_LINE,
    "farm_survey": schemas.FARM_FILE,
    "crop_samples": schemas.CROP_FILE,
    "sensor_feed": schemas.SENSOR_MESSAGE,
    "reading_lines": schemas.JSON_LINE,
    "weather_replies": schemas.WEATHER_REPLY,
}

_STORED_NAMES = {
    REGIONS: "farm_regions",
    FARMS: "farm_registry",
    READINGS: "sensor_readings",
    HARVESTS: "harvests",
    WEATHER: "weather_slots",
}


class Dataset(StarSchema):
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a table listed in ``TABLE_SCHEMAS`` as stored, converting NaN to null."""
        self._require(name)
        return read_records(
            self.spark, f"{self.folder}/{name}.parquet", TABLE_SCHEMAS[name]
        )

    def stream(self, name: str, single_batch: bool = False) -> DataFrame:
        """Stream the rows of ``table(name)`` in micro-batches of bounded size.

        Stored files are unordered, so jobs that depend on arrival order should set ``single_batch``.
        """
        self._require(name)
        # The file stream source rejects a single file path, but accepts a glob that matches one file.
        path = f"{self.folder}/{{{name}.parquet}}"
        max_bytes = None if single_batch else BYTES_PER_BATCH
        return stream_records(
            self.spark, path, TABLE_SCHEMAS[name], bytes_per_batch=max_bytes
        )

    @property
    def farm_file(self) -> DataFrame:
        return self.table("farm_survey")

    @property
    def crop_file(self) -> DataFrame:
        return self.table("crop_samples")

    def csv_lines(self, file_kind: str) -> DataFrame:
        """Return the lines of the raw ``farms`` or ``crops`` files."""
        return self.table("csv_lines").filter(col("file_kind") == file_kind)

    def read(self, table: StarTable) -> DataFrame:
        if table is CROPS:
            return crop_profiles(self.crop_file, self.regions)
        df = self.table(_STORED_NAMES[table])
        if table is READINGS:
            df = with_derived_columns(df)
        if table is HARVESTS:
            df = with_days_check(df)
        layout = table.layout
        return (
            df.withColumn(layout.day_column, utc_date(layout.time_column))
            if layout.day_column
            else df
        )

    @property
    def stored_names(self) -> dict[StarTable, str]:
        return _STORED_NAMES

    def copy_into(self, warehouse: Warehouse, *tables: StarTable) -> None:
        """Idempotently import stored tables into a warehouse, preserving IDs and duplicates."""

        def copy_table(table: StarTable) -> None:
            warehouse.table(table).append(
                self.read(table), LoadKey(f"import/{self.folder}")
            )

        run_concurrently(self.spark, copy_table, tables)

    def scratch_warehouse(
        self, *tables: StarTable, in_catalog: bool = False
    ) -> Warehouse:
        """Create a temporary warehouse with a copy of ``tables``. It lasts until the application exits."""
        database = new_scratch_database_name(self.spark) if in_catalog else None
        warehouse = Warehouse.create(
            self.spark, new_scratch_path(self.spark, "warehouse"), database
        )
        self.copy_into(warehouse, *tables)
        return warehouse

    def _require(self, name: str) -> None:
        if not files.exists(self.spark, f"{self.folder}/{name}.parquet"):
            raise MissingTableError(f"the folder {self.folder} has no table {name}")


def open_star(spark: SparkSession, folder: str) -> StarSchema:
    """Open the star schema in ``folder``, which contains either a warehouse or a dataset."""
    return (
        Warehouse(spark, folder)
        if Warehouse.exists(spark, folder)
        else Dataset(spark, folder)
    )
