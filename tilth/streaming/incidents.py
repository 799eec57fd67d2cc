"""Group each farm's critical readings into incidents so that a farmer is alerted only once."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tilth.functions.agronomy import DASHBOARD_SEVERITY
from tilth.functions.temporal import to_micros, period_number
from tilth.streaming.live_views import is_within_max_lateness
from tilth.streaming.runner import (
    DEFAULT_INTERVAL,
    FOLD_EVERY,
    append_and_fold,
    start_stream,
)
from tilth.warehouse.layout import Layout
from tilth.warehouse.table import LoadKey
from tilth.warehouse.warehouse import Warehouse

INCIDENTS = "critical_incidents"

# Consecutive critical readings at most this far apart belong to the same incident.
MAX_INCIDENT_GAP = timedelta(hours=6)


def track_incidents(
    warehouse: Warehouse,
    readings: DataFrame,
    every: str | None = DEFAULT_INTERVAL,
    max_pause: timedelta = MAX_INCIDENT_GAP,
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Maintain all incidents, including open ones, in ``critical_incidents``.

    Spark's session windows emit a session only after it closes, which is too late for alerting.
    Instead, each micro-batch appends its own incidents and ``read_incidents`` merges adjacent ones.
    """
    critical_df = readings.filter(
        isnotnull("farm_id")
        & is_within_max_lateness()
        & DASHBOARD_SEVERITY.is_critical()
    )
    reading_spans_df = critical_df.select(
        "farm_id",
        col("reading_ts").alias("start_ts"),
        col("reading_ts").alias("end_ts"),
        lit(1).cast("bigint").alias("readings"),
        col("soil_moisture_pct").alias("min_moisture"),
        col("temperature_c").alias("max_temp"),
    )
    layout = Layout(
        reading_spans_df.schema,
        "Runs of critical readings per farm",
        day_column="end_date",
        time_column="end_ts",
    )
    table = warehouse.ensure_table(INCIDENTS, layout)

    def process_batch(batch_df: DataFrame, load_key: LoadKey) -> None:
        # All readings in a time bucket of length max_pause belong to one incident, so pre-aggregate them.
        spans_df = _aggregate_spans(
            batch_df.withColumn("group", period_number("start_ts", max_pause))
        )
        append_and_fold(
            table,
            spans_df,
            load_key,
            lambda df: _merge_adjacent_spans(df, max_pause),
            fold_every,
        )

    return start_stream(warehouse, INCIDENTS, reading_spans_df, process_batch, every)


def read_incidents(
    warehouse: Warehouse, max_pause: timedelta = MAX_INCIDENT_GAP
) -> DataFrame:
    """Return one row per incident, merged across all micro-batches processed so far."""
    return _merge_adjacent_spans(warehouse.read(INCIDENTS), max_pause)


def _merge_adjacent_spans(spans_df: DataFrame, max_pause: timedelta) -> DataFrame:
    """Merge each farm's spans that overlap or are within ``max_pause``. A farm has at most a few per day."""
    farm_window = Window.partitionBy("farm_id").orderBy("start_ts", "end_ts")
    prev_max_end = F.max("end_ts").over(
        farm_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "is_new",
        unix_micros("start_ts") - unix_micros(prev_max_end) > to_micros(max_pause),
    )
    return _aggregate_spans(
        flagged_df.withColumn("group", count_if("is_new").over(farm_window))
    )


def _aggregate_spans(spans_df: DataFrame) -> DataFrame:
    return (
        spans_df.groupBy("farm_id", "group")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("readings").alias("readings"),
            F.min("min_moisture").alias("min_moisture"),
            F.max("max_temp").alias("max_temp"),
        )
        .drop("group")
    )
