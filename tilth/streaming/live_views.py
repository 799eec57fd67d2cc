"""Dashboard views maintained incrementally from a stream of readings instead of being recomputed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from tilth.functions.temporal import SECOND, to_micros
from tilth.operators.columns import conform_to_schema
from tilth.plans import views
from tilth.plans.regions import with_region_name
from tilth.scratch import materialize
from tilth.streaming.runner import (
    DEFAULT_INTERVAL,
    FOLD_EVERY,
    append_and_fold,
    keep_current,
    start_stream,
    with_first_sightings,
)
from tilth.warehouse.layout import Layout
from tilth.warehouse.star import StarSchema
from tilth.warehouse.table import LoadKey
from tilth.warehouse.warehouse import Warehouse

LATEST_READINGS = "live_newest_readings"
ZONE_SUMS = "live_zone_sums"
ANOMALY_FEED = "live_anomaly_feed"
SENSOR_TREND = "live_sensor_trend"

MAX_LATENESS = timedelta(hours=24)


def is_within_max_lateness(max_lateness: timedelta = MAX_LATENESS) -> Column:
    """Return a predicate for readings whose ingestion delay is between zero and ``max_lateness``."""
    return (unix_micros("ingested_at") - unix_micros("reading_ts")).between(
        0, to_micros(max_lateness)
    )


def track_newest_readings(
    warehouse: Warehouse,
    readings: DataFrame,
    every: str | None = DEFAULT_INTERVAL,
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Maintain each farm's latest readings, including ties, in ``live_newest_readings``.

    The number of ties per farm is unbounded, so they are stored in the table rather than in Spark state.
    Each micro-batch appends its latest readings per farm, and ``latest_readings`` is always exact.
    """
    table = warehouse.ensure_table(
        LATEST_READINGS, Layout(readings.schema, "Each farm's newest readings")
    )

    def process_batch(batch_df: DataFrame, load_key: LoadKey) -> None:
        append_and_fold(table, batch_df, load_key, views.newest_per_farm, fold_every)

    return start_stream(warehouse, LATEST_READINGS, readings, process_batch, every)


def latest_readings(
    warehouse: Warehouse, dimensions: StarSchema | None = None
) -> DataFrame:
    """Build the latest-readings view from the tracked snapshot, avoiding a scan of the full history."""
    star = dimensions or warehouse
    return views.latest_readings(
        warehouse.read(LATEST_READINGS), star.farms, star.regions
    )


def track_zone_summary(
    warehouse: Warehouse,
    readings: DataFrame,
    every: str | None = DEFAULT_INTERVAL,
    dimensions: StarSchema | None = None,
) -> StreamingQuery:
    """Maintain the regional sums used by ``zone_summary`` in ``live_zone_sums``.

    Each micro-batch adds its farms' sums to one row per region. Spark's state store is used only to detect
    farms that are new to a region. Readings are weighted by the harvests known when the stream starts.
    """
    harvest_totals_df = materialize(
        views.harvest_totals((dimensions or warehouse).harvests), "harvest-totals"
    )
    measures_df = readings.select(
        "region_id", "farm_id", "anomaly_flag", *views.CONDITION_MEASURES.values()
    )
    combined_df = with_first_sightings(
        measures_df, readings.select("region_id", "farm_id").dropna().distinct()
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        farm_totals_df = views.farm_totals(batch_df.filter("NOT is_first")).withColumn(
            "farms", lit(0)
        )
        new_farms_df = batch_df.filter("is_first").select(
            "region_id", "farm_id", lit(1).alias("farms")
        )
        batch_harvests_df = harvest_totals_df.join(
            batch_df.select("farm_id").distinct(), "farm_id", "left_semi"
        )
        return views.aggregate_zone_sums(
            farm_totals_df.unionByName(new_farms_df, allowMissingColumns=True),
            batch_harvests_df,
        )

    empty_df = conform_to_schema(warehouse.spark.range(0), combined_df.schema)
    table = warehouse.ensure_table(
        ZONE_SUMS,
        Layout(aggregate_batch(empty_df).schema, "Sums for the live zone summary"),
    )

    def process_batch(batch_df: DataFrame, load_key: LoadKey) -> None:
        sums_df = aggregate_batch(
            materialize(batch_df, "sightings", warehouse.spark)
        ).unionByName(table.read())
        table.replace(
            sums_df.groupBy("region_id").agg(
                *(F.sum(name).alias(name) for name in sums_df.columns[1:])
            ),
            load_key,
        )

    return start_stream(warehouse, ZONE_SUMS, combined_df, process_batch, every)


def zone_summary(
    warehouse: Warehouse, dimensions: StarSchema | None = None
) -> DataFrame:
    """Return the zone summary for all readings processed by ``track_zone_summary``."""
    return views.zones_from_sums(
        warehouse.read(ZONE_SUMS), (dimensions or warehouse).regions
    )


def feed_anomalies(
    warehouse: Warehouse,
    readings: DataFrame,
    every: str | None = DEFAULT_INTERVAL,
    dimensions: StarSchema | None = None,
) -> StreamingQuery:
    """Append anomaly log rows to ``live_anomaly_feed`` as readings arrive."""
    alerts_df = views.anomaly_log(readings, (dimensions or warehouse).regions)
    layout = Layout(
        alerts_df.schema,
        "Flagged readings",
        day_column="reading_date",
        time_column="reading_ts",
    )
    table = warehouse.ensure_table(ANOMALY_FEED, layout)
    return start_stream(warehouse, ANOMALY_FEED, alerts_df, table.append, every)


def track_sensor_trend(
    warehouse: Warehouse,
    readings: DataFrame,
    every: str | None = DEFAULT_INTERVAL,
    dimensions: StarSchema | None = None,
    max_lateness: timedelta = MAX_LATENESS,
) -> StreamingQuery:
    """Maintain hourly mean temperature and humidity per region in ``live_sensor_trend``, including open windows.

    Late data is filtered on each reading's own event and ingestion times. As long as readings arrive
    in ingestion order, the watermark therefore only evicts state and never drops a valid reading.
    """
    on_time_df = with_region_name(
        readings.filter(is_within_max_lateness(max_lateness)),
        (dimensions or warehouse).regions,
    )
    trend_df = (
        on_time_df.withWatermark("reading_ts", f"{max_lateness // SECOND} seconds")
        .groupBy("region_name", window("reading_ts", "1 hour").alias("hour_start"))
        .agg(
            count("*").alias("readings"),
            avg("temperature_c").alias("avg_temp"),
            avg("humidity_pct").alias("avg_humidity"),
        )
        .withColumn("hour_start", col("hour_start.start"))
    )
    layout = Layout(
        trend_df.schema,
        "Hourly means per region",
        day_column="reading_date",
        time_column="hour_start",
    )
    return keep_current(
        warehouse, SENSOR_TREND, trend_df, ["region_name", "hour_start"], layout, every
    )
