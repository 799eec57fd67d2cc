"""Physical table layout: schema, partitioning and sort order."""

import json
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql.types import StructField, StructType

from tilth import schemas

# Each write goes to its own directory, exposed to readers as this partition column.
BATCH = "batch"

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TablePartition(NamedTuple):
    """One write's partition for one day. ``day`` is None for null timestamps or tables not partitioned by date."""

    batch: str
    day: date | None = None


@dataclass(frozen=True)
class Layout:
    """A table's schema and physical layout.

    Setting ``day_column`` partitions the table by date. That column is either part of ``schema`` or
    derived as the UTC date of ``time_column``. Files are sorted by ``cluster_by`` so that Parquet
    statistics enable data skipping within a day. New ``id_column`` values continue from the maximum.
    """

    schema: StructType
    description: str = ""
    day_column: str | None = None
    time_column: str | None = None
    cluster_by: list[str] = field(default_factory=list)
    id_column: str | None = None
    properties: dict[str, str] = field(default_factory=dict)

    @property
    def day_columns(self) -> list[str]:
        return [self.day_column] if self.day_column else []

    @property
    def order(self) -> list[str]:
        return [*self.day_columns, *self.cluster_by]

    @property
    def visible_columns(self) -> list[str]:
        return [*self.schema.names, *(self.day_columns if self.time_column else [])]

    @property
    def stored_schema(self) -> StructType:
        """The data columns, followed by the partition columns."""
        return StructType(
            [
                *schemas.drop_fields(self.schema, *self.day_columns),
                StructField(
                    BATCH,
                    schemas.STRING,
                    metadata={"comment": "The write that stored the row"},
                ),
                *(
                    StructField(name, schemas.DATE, metadata={"comment": "UTC date"})
                    for name in self.day_columns
                ),
            ]
        )

    def folder_of(self, partition: TablePartition) -> str:
        day_dirs = (
            f"{name}={partition.day or _NULL_PARTITION}" for name in self.day_columns
        )
        return "/".join([f"{BATCH}={partition.batch}", *day_dirs])

    @staticmethod
    def part_in(partition_path: str) -> TablePartition:
        """Parse a relative partition path. This is the inverse of ``folder_of``."""
        batch, *days = (
            segment.partition("=")[2] for segment in partition_path.split("/")
        )
        return TablePartition(
            batch, *(date.fromisoformat(day) for day in days if day != _NULL_PARTITION)
        )

    def to_json(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()}, indent=2)

    @classmethod
    def from_json(cls, text: str) -> "Layout":
        values = json.loads(text)
        return cls(**{**values, "schema": StructType.fromJson(values["schema"])})
