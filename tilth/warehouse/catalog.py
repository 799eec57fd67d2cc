"""Register warehouse tables in the Spark catalog so that SQL clients can query them by name."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from tilth.warehouse.layout import BATCH, Layout, TablePartition


def quote_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(
    spark: SparkSession, table_name: str, layout: Layout, location: str
) -> None:
    """Register an external table and sync its partitions from ``location``."""
    spark.sql(_build_create_table_sql(table_name, layout, location))
    spark.sql(f"MSCK REPAIR TABLE {table_name} SYNC PARTITIONS")
    _update_table_stats(spark, table_name, layout)


def update_partitions(
    spark: SparkSession,
    table_name: str,
    layout: Layout,
    added: Iterable[TablePartition],
    dropped: Iterable[TablePartition],
) -> None:
    if dropped := [_partition_spec(layout, partition) for partition in dropped]:
        spark.sql(f"ALTER TABLE {table_name} DROP IF EXISTS {', '.join(dropped)}")
    if added := [_partition_spec(layout, partition) for partition in added]:
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(added)}")
    if added or dropped:
        _update_table_stats(spark, table_name, layout)


def register_unpartitioned_table(
    spark: SparkSession, table_name: str, location: str
) -> None:
    """Register an unpartitioned external table over the files currently in ``location``."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} USING parquet LOCATION {quote_sql_literal(location)}"
    )
    spark.catalog.refreshTable(table_name)


def register_database(spark: SparkSession, database: str, warehouse_dir: str) -> None:
    """Create the catalog database for ``warehouse_dir``. Raise if an unrelated database has the same name."""
    # Dropping a database deletes its location, so point it at an empty directory rather than the data.
    location = quote_sql_literal(f"{warehouse_dir}/_database")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location} COMMENT {quote_sql_literal(warehouse_dir)}"
    )
    if spark.catalog.getDatabase(database).description != warehouse_dir:
        raise ValueError(
            f"the database {database} exists and does not belong to the warehouse in {warehouse_dir}"
        )


def _update_table_stats(spark: SparkSession, table_name: str, layout: Layout) -> None:
    """Update the size statistics needed to plan broadcast joins. Daily tables are never broadcast, so skip them."""
    if not layout.day_column:
        spark.sql(f"ANALYZE TABLE {table_name} COMPUTE STATISTICS NOSCAN")


def _build_create_table_sql(table_name: str, layout: Layout, location: str) -> str:
    column_defs = (
        f"`{field.name}` {field.dataType.simpleString()} COMMENT {quote_sql_literal(field.metadata.get('comment', ''))}"
        for field in layout.stored_schema
    )
    properties = ", ".join(
        f"{quote_sql_literal(key)} = {quote_sql_literal(value)}"
        for key, value in layout.properties.items()
    )
    return f"""
        CREATE TABLE IF NOT EXISTS {table_name} ({", ".join(column_defs)})
        USING parquet
        PARTITIONED BY ({", ".join([BATCH, *layout.day_columns])})
        LOCATION {quote_sql_literal(location)}
        COMMENT {quote_sql_literal(layout.description)}
        {f"TBLPROPERTIES ({properties})" if properties else ""}
    """


def _partition_spec(layout: Layout, partition: TablePartition) -> str:
    day_literal = (
        quote_sql_literal(partition.day.isoformat()) if partition.day else "NULL"
    )
    assignments = [
        f"{BATCH} = {quote_sql_literal(partition.batch)}",
        *(f"{name} = {day_literal}" for name in layout.day_columns),
    ]
    return f"PARTITION ({', '.join(assignments)})"
