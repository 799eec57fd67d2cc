"""Tests that tables and outputs are plain directories, updated atomically without losing files from other runs."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.helpers import REGION_ROWS, at, create_df, local_path, collect_sorted_rows
from tilth import files
from tilth.jobs import setup
from tilth.operators.ordering import number_by_key
from tilth.scratch import (
    materialize,
    new_scratch_database_name,
    new_scratch_path,
    scratch_scope,
)
from tilth.warehouse.star import READINGS, REGIONS, STAR_TABLES, MissingTableError
from tilth.warehouse.table import ConcurrentWriteError, LoadKey
from tilth.warehouse.warehouse import Warehouse


@pytest.fixture
def table(warehouse):
    return warehouse.table(READINGS)


@pytest.fixture
def readings(spark):
    timestamps = [
        at("2025-05-01T23:59:59"),
        at("2025-05-02T00:00"),
        at("2025-05-03T12:00"),
        None,
    ]
    return create_df(
        spark,
        "reading_id int, reading_ts timestamp",
        list(zip((1, 2, 3, 9), timestamps)),
    )


def test_append_matches_columns_by_name(spark, table):
    table.append(
        create_df(spark, "unknown string, SOIL_PH int, reading_id int", [("x", 6, 4)])
    )
    assert collect_sorted_rows(table.read(), "reading_id", "soil_ph", "farm_id") == [
        (4, 6.0, None)
    ]


def test_rows_are_partitioned_by_utc_date_and_range_reads_prune_partitions(
    table, readings
):
    table.append(readings)
    assert {part.day for part in table.parts()} == {
        date(2025, 5, 1),
        date(2025, 5, 2),
        date(2025, 5, 3),
        None,
    }

    single_day_df = table.read_between(at("2025-05-02T00:00"), at("2025-05-03T00:00"))
    assert collect_sorted_rows(single_day_df, "reading_id") == [(2,)]
    assert {Path(path).parent.name for path in single_day_df.inputFiles()} == {
        "reading_date=2025-05-02"
    }


def test_id_sequence_continues_and_duplicate_load_is_skipped_across_sessions(
    spark, warehouse, table, readings
):
    assert table.ids.next_id() == 1
    table.append(readings, LoadKey("first"))
    reopened_table = Warehouse(spark.newSession(), warehouse.folder).table(READINGS)
    reopened_table.append(readings, LoadKey("first"))
    reopened_table.append_numbered(
        number_by_key(readings, ["reading_id"], "reading_id"), LoadKey("second")
    )
    assert collect_sorted_rows(table.read(), "reading_id") == [
        (n,) for n in (1, 2, 3, 9, 10, 11, 12, 13)
    ]


def test_table_directory_is_readable_as_plain_parquet(spark, table, readings):
    table.append(readings)
    table.append(readings)
    table.rewrite(
        table.parts({date(2025, 5, 1)}),
        readings.filter("reading_id = 1").withColumn("reading_id", lit(7)),
    )
    assert collect_sorted_rows(spark.read.parquet(table.folder), "reading_id") == [
        (n,) for n in (2, 2, 3, 3, 7, 9, 9)
    ]


def test_load_stays_idempotent_after_table_rewrite(table, readings):
    table.append(readings, LoadKey("june"))
    table.replace(table.read())
    table.append(readings, LoadKey("june"))
    assert table.read().count() == 4


def test_concurrent_loads_succeed_with_disjoint_ids(warehouse, table, readings):
    numbered_readings = number_by_key(readings, ["reading_id"], "reading_id")
    staged_backlog = table.stage(
        table.with_new_ids(numbered_readings, LoadKey("backlog")), LoadKey("backlog")
    )
    warehouse.table(READINGS).append_numbered(numbered_readings, LoadKey("stream", 0))
    table.publish(staged_backlog)
    assert collect_sorted_rows(table.read(), "reading_id") == [
        (n,) for n in range(1, 9)
    ]


def test_corrupt_id_metadata_raises_instead_of_resetting_sequence(
    warehouse, table, readings
):
    table.append(readings)
    (local_path(warehouse.folder) / "_aside" / READINGS.name / "ids" / "stray").touch()
    with pytest.raises(ValueError):
        warehouse.table(READINGS).ids.next_id()


def test_replace_interrupted_between_renames_completes_on_open(
    warehouse, table, readings, monkeypatch
):
    table.append(readings)
    staged = table.stage(readings.filter("reading_id > 1"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "move", lambda *_: 1 / 0)
        table.publish(staged, replacing=table.parts())
    assert collect_sorted_rows(warehouse.readings, "reading_id") == [(2,), (3,), (9,)]


def test_failed_write_leaves_table_unchanged(table, readings):
    table.append(readings)
    failing_df = readings.withColumn(
        "farm_id", when(col("reading_id") == 3, raise_error("disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    assert table.read().count() == 4


def test_rewrite_preserves_concurrent_appends_and_files_from_other_runs(
    spark, table, readings, new_run
):
    table.append(readings)
    new_run()
    old_parts = table.parts()
    staged = table.stage(table.read().filter("reading_id > 1"))
    table.append(readings.withColumn("reading_id", lit(50)))

    table.publish(staged, replacing=old_parts)

    assert collect_sorted_rows(table.read(), "reading_id") == [
        (n,) for n in (2, 3, 9, 50, 50, 50, 50)
    ]
    assert spark.read.parquet(*table.unused_paths()).count() == 4


def test_conflicting_writes_are_rejected(warehouse, table, readings):
    table.append(readings)
    parts = table.parts()
    staged_rewrite = table.stage(readings)
    staged_duplicate = table.stage(readings, LoadKey("other"))
    warehouse.table(READINGS).replace(
        readings.withColumn("reading_id", lit(50)), LoadKey("other")
    )

    for staged, parts_to_replace in ((staged_rewrite, parts), (staged_duplicate, ())):
        with pytest.raises(ConcurrentWriteError):
            table.publish(staged, parts_to_replace)


def test_create_warehouse_is_idempotent(spark, regions, readings, tmp_path):
    database = new_scratch_database_name(spark)
    setup.create_warehouse(spark, str(tmp_path), regions, database).table(
        READINGS
    ).append(readings)

    metadata_df = setup.describe_tables(
        setup.create_warehouse(spark, str(tmp_path), regions, database)
    )

    row_counts = {REGIONS: 3, READINGS: 4}
    assert collect_sorted_rows(metadata_df) == sorted(
        (
            t.name,
            c,
            t.layout.schema[c].dataType.simpleString(),
            c == t.primary_key,
            row_counts.get(t, 0),
        )
        for t in STAR_TABLES
        for c in t.columns
    )
    table_name = f"{database}.{READINGS.name}"
    assert all(column.description for column in spark.catalog.listColumns(table_name))
    assert "reading_date" in [
        column.name
        for column in spark.catalog.listColumns(table_name)
        if column.isPartition
    ]
    table_properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect())
    assert table_properties["foreign_keys"] == "dim_farms.farm_id,dim_regions.region_id"
    assert table_properties["not_null"] == "reading_id,ingested_at"


def test_setup_rejects_duplicate_regions_and_database_of_another_warehouse(
    spark, regions, tmp_path
):
    duplicate_regions = create_df(
        spark, REGIONS.layout.schema, [*REGION_ROWS, {**REGION_ROWS[0], "region_id": 8}]
    )
    with pytest.raises(ValueError, match="of its own"):
        setup.create_warehouse(spark, str(tmp_path / "twins"), duplicate_regions)
    database = new_scratch_database_name(spark)
    setup.create_warehouse(spark, str(tmp_path / "one"), regions, database)
    with pytest.raises(ValueError, match="does not belong"):
        setup.create_warehouse(spark, str(tmp_path / "two"), regions, database)
    with pytest.raises(MissingTableError):
        Warehouse(spark, str(tmp_path / "two"))


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    outer_path = local_path(materialize(spark.range(3), "outer").inputFiles()[0])
    with scratch_scope():
        inner_path = local_path(materialize(spark.range(3), "inner").inputFiles()[0])
    assert outer_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_path.exists() and not inner_path.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "anything")
