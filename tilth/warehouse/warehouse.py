"""A warehouse directory containing the six star schema tables and any derived tables."""

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tilth import files
from tilth.warehouse import catalog
from tilth.warehouse.layout import Layout
from tilth.warehouse.star import (
    READINGS,
    STAR_TABLES,
    MissingTableError,
    StarSchema,
    StarTable,
)
from tilth.warehouse.table import Table

_SETTINGS_FILE = "_warehouse.json"
_LAYOUT_FILE = "_layout.json"


class Warehouse(StarSchema):
    """An existing warehouse. All state is stored in its directory, so any Spark session can open it."""

    def __init__(self, spark: SparkSession, folder: str):
        if not self.exists(spark, folder):
            raise MissingTableError(f"there is no warehouse in {folder}")
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.database: str | None = json.loads(
            files.read_text(spark, f"{folder}/{_SETTINGS_FILE}")
        )["database"]
        if self.database:
            catalog.register_database(spark, self.database, self.folder)

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        return files.exists(spark, f"{folder}/{_SETTINGS_FILE}")

    @classmethod
    def create(
        cls, spark: SparkSession, folder: str, database: str | None = None
    ) -> "Warehouse":
        """Create the warehouse and its six tables if missing, leaving existing ones unchanged.

        If ``database`` is set, every table is also kept registered under it in the Spark catalog.
        """
        if database:
            catalog.register_database(
                spark, database, files.qualify_path(spark, folder)
            )
        files.create_text_atomic(
            spark, f"{folder}/{_SETTINGS_FILE}", json.dumps({"database": database})
        )
        warehouse = cls(spark, folder)
        if database and database != warehouse.database:
            raise ValueError(
                f"the warehouse in {folder} was created with database {warehouse.database}"
            )
        for table in STAR_TABLES:
            warehouse.ensure_table(table.name, table.layout_with_keys)
        return warehouse

    def table(self, table: StarTable | str) -> Table:
        """Open an existing table. Jobs open their targets first so they fail before writing if one is missing."""
        name = table if isinstance(table, str) else table.name
        if not self.has_table(name):
            raise MissingTableError(
                f"the warehouse in {self.folder} has no table {name}"
            )
        layout = Layout.from_json(
            files.read_text(self.spark, f"{self.folder}/{name}/{_LAYOUT_FILE}")
        )
        opened_table = self._table(name, layout)
        opened_table.finish_replacements()
        return opened_table

    def has_table(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/{name}/{_LAYOUT_FILE}")

    def ensure_table(self, name: str, layout: Layout) -> Table:
        """Return the table ``name``, creating an empty one with ``layout`` if it does not exist."""
        if not self.has_table(name):
            if layout.id_column:
                self._table(name, layout).ids.start()
            files.create_text_atomic(
                self.spark, f"{self.folder}/{name}/{_LAYOUT_FILE}", layout.to_json()
            )
        table = self.table(name)
        table.register()
        return table

    def tables(self) -> list[Table]:
        names = sorted(files.list_names(self.spark, self.folder))
        return [
            self.table(name)
            for name in names
            if not name.startswith("_") and self.has_table(name)
        ]

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, kept inside the warehouse so it moves with the tables."""
        return f"{self.folder}/_checkpoints/{stream_name}"

    def read(self, table: StarTable | str) -> DataFrame:
        return self.table(table).read()

    def readings_between(self, start: datetime, end: datetime) -> DataFrame:
        return self.table(READINGS).read_between(start, end)

    @property
    def stored_names(self) -> dict[StarTable, str]:
        return {table: table.name for table in STAR_TABLES}

    def _table(self, name: str, layout: Layout) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            layout,
            self.database and f"{self.database}.{name}",
        )
