"""Sensor message ingestion: enrichment, deduplication and throughput metrics."""

import logging
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from tilth.functions.temporal import (
    DAY,
    SECOND,
    period_number,
    period_start,
    truncate_to_second,
)
from tilth.jobs.setup import require_seeded_regions
from tilth.operators.ordering import number_in_read_order, with_running_totals
from tilth.operators.selection import first_per_key
from tilth.plans.corrections import READING_KEY
from tilth.plans.facts import readings_from_messages, normalize_measures
from tilth.schemas import SENSOR_MESSAGE
from tilth.scratch import materialize
from tilth.streaming.runner import (
    DEFAULT_INTERVAL,
    keep_merged,
    start_stream,
    with_first_sightings,
)
from tilth.warehouse.layout import Layout
from tilth.warehouse.star import READINGS
from tilth.warehouse.table import LoadKey
from tilth.warehouse.warehouse import Warehouse

log = logging.getLogger(__name__)

FIRST_MESSAGES = "first_messages"
INGEST_METRICS = "ingest_metrics"
METRICS_INTERVAL = timedelta(seconds=30)


class IngestTotals(NamedTuple):
    batches: int = 0
    rows: int = 0
    anomalies: int = 0


class IngestStream:
    """A running stream that enriches each message and appends it to the readings table exactly once.

    Each micro-batch reserves its IDs up front, allowing concurrent loads, and is shuffled only once.
    Startup fails if the table is missing or the regions have not been seeded.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        messages: DataFrame,
        every: str | None = DEFAULT_INTERVAL,
    ):
        self._warehouse = warehouse
        self._table = warehouse.table(READINGS)
        require_seeded_regions(warehouse)
        self.totals = IngestTotals()
        self.query = start_stream(warehouse, "ingest", messages, self._append, every)

    def stop(self) -> IngestTotals:
        """Stop the query and return this run's totals. The next run reprocesses any interrupted micro-batch."""
        self.query.stop()
        log.info("ingest stopped after %d batches: %d rows, %d anomalies", *self.totals)
        return self.totals

    def _append(self, messages: DataFrame, load_key: LoadKey) -> None:
        if self._table.has(load_key):
            return
        numbered_df = self._table.with_new_ids(
            number_in_read_order(messages, "reading_id"), load_key
        )
        readings_df = readings_from_messages(numbered_df, self._warehouse.regions)
        metric_exprs = {"anomalies": count_if(col("anomaly_flag") == 1)}
        write_result = self._table.publish(
            self._table.stage(readings_df, load_key, metric_exprs)
        )
        batch_totals = IngestTotals(
            1, write_result.rows, write_result.metrics["anomalies"]
        )
        self.totals = IngestTotals(
            *map(sum, zip(self.totals, batch_totals, strict=True))
        )
        log.info(
            "ingest batch %d: %d rows, %d anomalies",
            load_key.step,
            batch_totals.rows,
            batch_totals.anomalies,
        )


def drop_resends(
    warehouse: Warehouse,
    messages: DataFrame,
    every: str | None = DEFAULT_INTERVAL,
    forget_after: timedelta | None = None,
) -> StreamingQuery:
    """Deduplicate messages by sensor and second, appending the first of each to ``first_messages``.

    Keys are tracked in Spark's state store, so a micro-batch never reads the target table. They are
    retained indefinitely unless ``forget_after`` is set, in which case they expire that long after
    arrival and messages must not be out of arrival order by more than that duration.
    """
    layout = Layout(
        SENSOR_MESSAGE,
        "Messages without resends",
        day_column="reading_date",
        time_column="reading_ts",
    )
    table = warehouse.ensure_table(FIRST_MESSAGES, layout)
    has_key = isnotnull("sensor_id") & isnotnull("reading_ts")

    def process_batch(batch_df: DataFrame, load_key: LoadKey) -> None:
        # Spark commits a micro-batch's state as its rows are read, so evaluate it exactly once.
        batch_df = materialize(batch_df, "sightings", warehouse.spark)
        incoming_df = batch_df.filter("NOT is_first")
        new_keys_df = batch_df.filter("is_first").select(*READING_KEY)
        deduped_df = first_per_key(
            incoming_df.filter(has_key), READING_KEY, ["received_at", "msg_id"]
        )
        table.append(
            deduped_df.join(new_keys_df, READING_KEY, "left_semi").unionByName(
                incoming_df.filter(~has_key)
            ),
            load_key,
        )

    truncated_df = messages.withColumn("reading_ts", truncate_to_second("reading_ts"))
    keys_df = truncated_df.filter(has_key).select(*READING_KEY, "received_at")
    if forget_after is None:
        distinct_keys_df = keys_df.dropDuplicates(READING_KEY)
    else:
        watermarked_df = keys_df.withWatermark(
            "received_at", f"{forget_after // SECOND} seconds"
        )
        distinct_keys_df = watermarked_df.dropDuplicatesWithinWatermark(READING_KEY)
    combined_df = with_first_sightings(
        truncated_df, distinct_keys_df.select(*READING_KEY)
    )
    return start_stream(warehouse, FIRST_MESSAGES, combined_df, process_batch, every)


def track_ingest_metrics(
    warehouse: Warehouse, messages: DataFrame, every: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Maintain message and anomaly counts per 30-second arrival window in ``ingest_metrics``.

    Each micro-batch increments the stored counts, so a backlog is counted however late it is replayed.
    """

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("batch_start").agg(
            *(F.sum(name).alias(name) for name in ("batch_rows", "anomalies"))
        )

    message_counts_df = normalize_measures(messages).select(
        period_start("received_at", METRICS_INTERVAL).alias("batch_start"),
        lit(1).cast("bigint").alias("batch_rows"),
        col("anomaly_flag").cast("bigint").alias("anomalies"),
    )
    layout = Layout(
        message_counts_df.schema,
        "Counts per ingest interval",
        day_column="batch_date",
        time_column="batch_start",
    )
    return keep_merged(
        warehouse, INGEST_METRICS, message_counts_df, sum_counts, layout, every
    )


def ingest_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the tracked intervals, numbered chronologically, with running totals."""
    intervals_df = warehouse.read(INGEST_METRICS).withColumn("batches", lit(1))
    count_columns = ["batches", "batch_rows", "anomalies"]
    return with_running_totals(
        intervals_df,
        [],
        "batch_start",
        period_number("batch_start", DAY),
        count_columns,
    ).select(
        "batch_start",
        col("running_batches").alias("batch_no"),
        "batch_rows",
        "anomalies",
        col("running_batch_rows").alias("total_rows"),
        col("running_anomalies").alias("total_anomalies"),
    )
