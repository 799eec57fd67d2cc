"""Build a multi-season weekly history from archived and current readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, count, extract, lit, weekofyear

from tilth.functions.temporal import utc_date
from tilth.operators.columns import union_all
from tilth.plans.farms import DAILY_MEASURES
from tilth.plans.regions import with_region_name
from tilth.warehouse.layout import Layout
from tilth.warehouse.star import StarSchema
from tilth.warehouse.table import Table
from tilth.warehouse.warehouse import Warehouse

SEASON_HISTORY = "season_history"


def build_season_history(
    warehouse: Warehouse, archive: DataFrame, source: StarSchema | None = None
) -> Table:
    """Overwrite ``season_history`` using ``archive`` and the readings in ``source`` (default: the warehouse)."""
    star = source or warehouse
    columns = ("farm_id", "region_id", "reading_ts", *DAILY_MEASURES.values())
    history = weekly_history(
        union_all(df.select(*columns) for df in (archive, star.readings)), star.regions
    )
    table = warehouse.ensure_table(
        SEASON_HISTORY,
        Layout(history.schema, "Weekly conditions beside earlier years'"),
    )
    table.replace(history)
    return table


def weekly_history(readings: DataFrame, regions: DataFrame) -> DataFrame:
    """Average the per-farm means by region and ISO week, and add the same week's average over prior years."""
    reading_date = utc_date("reading_ts")
    week_keys = {
        "iso_year": extract(lit("YEAROFWEEK"), reading_date),
        "iso_week": weekofyear(reading_date),
    }
    farm_averages = (
        readings.dropna(subset=["farm_id", "reading_ts"])
        .groupBy(
            "region_id",
            "farm_id",
            *(expr.cast("bigint").alias(name) for name, expr in week_keys.items()),
        )
        .agg(*(avg(column).alias(name) for name, column in DAILY_MEASURES.items()))
    )
    prior_years_window = Window.partitionBy("region_name", "iso_week").orderBy(
        "iso_year"
    )
    prior_years_window = prior_years_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        with_region_name(farm_averages, regions)
        .groupBy("region_name", *week_keys)
        .agg(
            count("*").alias("farms"),
            *(avg(name).alias(f"avg_{name}") for name in DAILY_MEASURES),
        )
        .withColumn("earlier_years", count("*").over(prior_years_window))
        .withColumns(
            {
                f"usual_{name}": avg(f"avg_{name}").over(prior_years_window)
                for name in DAILY_MEASURES
            }
        )
    )
