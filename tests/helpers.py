"""Helpers for building small test inputs and comparing results."""

import math
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tilth.dataset import TABLE_SCHEMAS

REGION_ROWS = [
    dict(region_id=1, region_name="North", latitude=50.0, longitude=10.0),
    dict(region_id=2, region_name="Côte d'Or, Lower", latitude=-20.0, longitude=-60.0),
    dict(region_id=3, region_name="Idle", latitude=0.0, longitude=0.0),
]


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_parquet(path: Path, schema: StructType, rows: list) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_dataset(dataset_dir: Path, **tables: list) -> str:
    """Write a Parquet dataset and return its path. Unspecified tables are empty, except for ``farm_regions``."""
    tables.setdefault("farm_regions", REGION_ROWS)
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(dataset_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(dataset_dir)


def _to_arrow_table(schema: StructType, rows: list) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    assert all(record.keys() <= set(schema.names) for record in records)
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _normalize_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def run_sql(dataset_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Query a dataset with DuckDB and return the column names and rows, normalized as in ``collect_sorted_rows``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{dataset_dir}/{name}.parquet'")
        relation = connection.sql(query)
        return list(relation.columns), _normalize_rows(relation.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        _normalize_rows(actual), _normalize_rows(expected), strict=True
    ):
        if row != expected_row and not (
            len(row) == len(expected_row) and all(map(_values_match, row, expected_row))
        ):
            raise AssertionError(f"got {row}\nwanted {expected_row}")


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _normalize_rows(rows) -> list[tuple]:
    def to_utc(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
        return value

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted((tuple(map(to_utc, row)) for row in rows), key=sort_key)


def local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
