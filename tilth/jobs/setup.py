"""Create a warehouse and publish its views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, countDistinct, lit

from tilth.jobs.dashboard import read_stored_panels
from tilth.operators.columns import union_all
from tilth.session import create_small_dataframe
from tilth.warehouse.star import REGIONS, STAR_TABLES, MissingTableError
from tilth.warehouse.stored_views import recent_anomalies_definition, view_definitions
from tilth.warehouse.table import LoadKey
from tilth.warehouse.warehouse import Warehouse


def create_warehouse(
    spark: SparkSession, folder: str, regions: DataFrame, database: str | None = None
) -> Warehouse:
    """Create the six star schema tables if they do not exist, and seed the region lookup if it is empty."""
    warehouse = Warehouse.create(spark, folder, database)
    regions_table = warehouse.table(REGIONS)
    if not regions_table.parts():
        counts = regions.agg(
            count("*"), countDistinct("region_id"), countDistinct("region_name")
        )
        if len(set(counts.first())) > 1:
            raise ValueError("every region needs an id and a name of its own")
        regions_table.append(regions, LoadKey("seed"))
    return warehouse


def require_seeded_regions(warehouse: Warehouse) -> DataFrame:
    """Return the region lookup. Raise if it is unseeded, since a load would store every row with no region."""
    regions_table = warehouse.table(REGIONS)
    if not regions_table.parts():
        raise MissingTableError(
            f"{REGIONS.name} in {warehouse.folder} has not been seeded"
        )
    return regions_table.read()


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return the declared columns of the six tables as reported by the Spark catalog, with row counts."""
    spark = warehouse.spark
    column_rows, count_dfs = [], []
    for table in STAR_TABLES:
        name = _registered_table_name(warehouse, table.name)
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        column_rows += [
            (
                table.name,
                column.name,
                column.dataType,
                column.name == properties["primary_key"],
            )
            for column in spark.catalog.listColumns(name)
            if not column.isPartition
            and column.name not in properties["helper_columns"].split(",")
        ]
        count_dfs.append(
            spark.sql(
                f"SELECT '{table.name}' AS table_name, count(*) AS table_rows FROM {name}"
            )
        )
    schema = "table_name string, column_name string, data_type string, is_primary_key boolean"
    return create_small_dataframe(spark, column_rows, schema).join(
        union_all(count_dfs), "table_name"
    )


def publish_views(warehouse: Warehouse, with_recent: bool = False) -> None:
    """Create or replace the five views in the warehouse's database, and optionally ``vw_anomaly_log_recent``."""
    optional_views = (
        {"vw_anomaly_log_recent": recent_anomalies_definition(warehouse.database)}
        if with_recent
        else {}
    )
    store_views(warehouse, view_definitions(warehouse.database) | optional_views)


def store_views(warehouse: Warehouse, definitions: dict[str, str]) -> None:
    """Create persistent SQL views, which reflect the contents of their tables at query time.

    Each also gets a temporary view, so this session can query it by its unqualified name.
    """
    for table in STAR_TABLES:
        _registered_table_name(warehouse, table.name)
    for name, query in definitions.items():
        qualified_name = f"{warehouse.database}.{name}"
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} AS {query}")
        warehouse.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM {qualified_name}"
        )


def register_temp_views(warehouse: Warehouse) -> None:
    """Register current table snapshots, stored panels and views as temporary views. No database is required."""
    for table in warehouse.tables():
        table.read().createOrReplaceTempView(table.name)
    for name, df in read_stored_panels(warehouse).items():
        df.createOrReplaceTempView(name)
    for name, query in (
        view_definitions(None)
        | {"vw_anomaly_log_recent": recent_anomalies_definition(None)}
    ).items():
        warehouse.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")


def describe_views(warehouse: Warehouse) -> DataFrame:
    """Query each published view and return its row and column counts."""
    database = warehouse.database
    view_dfs = {
        name: warehouse.spark.sql(f"SELECT * FROM {database}.{name}")
        for name in view_definitions(database)
    }
    return union_all(
        df.agg(
            lit(name).alias("view_name"),
            count("*").alias("total_rows"),
            lit(len(df.columns)).cast("bigint").alias("column_count"),
        )
        for name, df in view_dfs.items()
    )


def _registered_table_name(warehouse: Warehouse, name: str) -> str:
    if not warehouse.database:
        raise ValueError(
            f"the warehouse in {warehouse.folder} was created without a catalog database"
        )
    table = warehouse.table(name)
    table.register()
    return table.catalog_name
