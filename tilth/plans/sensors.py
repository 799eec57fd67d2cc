"""Per-sensor time series analysis, partitioned into weekly blocks to limit skew from high-volume sensors."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    floor,
    lead,
    median,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tilth.functions.temporal import SECOND, period_number
from tilth.operators.joins import join_lookup
from tilth.operators.ordering import neighbours
from tilth.scratch import materialize

# Stored timestamps have second precision, so a sensor has at most 604,800 distinct timestamps per block.
_BLOCK_DURATION = timedelta(weeks=1)


def find_anomaly_episodes(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive flagged timestamps per sensor.

    Only a timestamp with no flagged readings ends a run; a reporting gap does not.
    """
    observations = (
        readings.dropna(subset=["sensor_id", "reading_ts"])
        .groupBy("sensor_id", "reading_ts")
        .agg(
            (F.max("anomaly_flag") == 0).alias("calm"),
            F.min("soil_moisture_pct").alias("moisture"),
            F.max("temperature_c").alias("temp"),
        )
    )
    runs = _find_runs_per_block(
        observations.withColumn("block", period_number("reading_ts", _BLOCK_DURATION))
    )

    # Only a block's first and last runs can cross block boundaries. Interior runs are already
    # complete, so they get a separate window partition per block.
    runs = runs.withColumn(
        "inside", when((col("run") > 0) & ~col("is_last"), col("block"))
    )
    run_window = Window.partitionBy("sensor_id", "inside").orderBy("block", "run")
    return (
        runs.withColumn("episode", count_if(col("run") > 0).over(run_window))
        .filter(col("moments") > 0)
        .groupBy("sensor_id", "inside", "episode")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("moments").alias("moments"),
            F.min("min_moisture").alias("min_moisture"),
            F.max("max_temp").alias("max_temp"),
        )
        .drop("inside", "episode")
    )


def _find_runs_per_block(observations: DataFrame) -> DataFrame:
    """Aggregate flagged observations into runs per sensor and block.

    Run ``n`` follows the block's ``n``th unflagged observation and may be empty.
    """
    block_window = Window.partitionBy("sensor_id", "block").orderBy("reading_ts")
    with_run_ids = observations.select(
        "*",
        count_if("calm")
        .over(block_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("run"),
        lead("reading_ts").over(block_window).isNull().alias("is_last"),
    )

    def when_flagged(name: str) -> Column:
        return when(~col("calm"), col(name))

    return (
        with_run_ids.filter(~col("calm") | col("is_last"))
        .groupBy("sensor_id", "block", "run")
        .agg(
            bool_or("is_last").alias("is_last"),
            F.min(when_flagged("reading_ts")).alias("start_ts"),
            F.max(when_flagged("reading_ts")).alias("end_ts"),
            count(when_flagged("reading_ts")).alias("moments"),
            F.min(when_flagged("moisture")).alias("min_moisture"),
            F.max(when_flagged("temp")).alias("max_temp"),
        )
    )


def find_reporting_gaps(readings: DataFrame, gap_factor: float = 3) -> DataFrame:
    """Find reporting gaps longer than ``gap_factor`` times the sensor's median interval."""
    timestamps = (
        readings.select("sensor_id", unix_seconds("reading_ts").alias("second"))
        .dropna()
        .distinct()
    )
    pairs = neighbours(
        timestamps,
        "sensor_id",
        "second",
        floor(col("second") / (_BLOCK_DURATION // SECOND)),
    )
    intervals = materialize(
        pairs.select(
            "sensor_id",
            "second",
            (col("second") - col("previous")).alias("gap_seconds"),
        ),
        "intervals",
    )
    # The median's aggregation buffer holds one count per distinct interval length. These lengths sum to
    # at most the total time span, so a year has fewer than 8,000 of them regardless of the row count.
    median_intervals = intervals.groupBy("sensor_id").agg(
        median("gap_seconds").alias("usual_seconds")
    )
    is_gap = col("gap_seconds") > gap_factor * col("usual_seconds")
    return join_lookup(intervals, median_intervals, ["sensor_id"], where=is_gap).select(
        "sensor_id",
        timestamp_seconds(col("second") - col("gap_seconds")).alias("gap_start"),
        timestamp_seconds("second").alias("gap_end"),
        "gap_seconds",
        "usual_seconds",
    )
