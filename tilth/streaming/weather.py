"""Streaming queries over weather API responses. A response without a forecast produces no rows."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    sequence,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tilth.functions.temporal import HOUR, to_micros, period_number, from_unix_micros
from tilth.operators.joins import join_lookup
from tilth.plans.forecasts import (
    FORECAST_VALUES,
    SLOT_KEY,
    select_candidate_forecasts,
    join_forecast_as_of,
)
from tilth.plans.regions import filter_known_regions, with_region_id
from tilth.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, struct
from tilth.scratch import materialize
from tilth.sources.weather_replies import SLOT_LENGTH, forecast_slots, parse_replies
from tilth.streaming.runner import DEFAULT_INTERVAL, keep_merged, start_stream
from tilth.warehouse.layout import BATCH, Layout, TablePartition
from tilth.warehouse.star import StarSchema
from tilth.warehouse.table import LoadKey, Table
from tilth.warehouse.warehouse import Warehouse

CURRENT_FORECAST = "live_forecast"
SENSOR_WEATHER = "live_sensor_weather"

# Forecasts older than this at the time of a reading are not matched to it.
MAX_FORECAST_AGE = timedelta(hours=24)

_TIE_BREAK = ["reply_id", "place"]
_MESSAGE_COLUMNS = dict(
    msg_id=BIGINT,
    region_id=BIGINT,
    region_name=STRING,
    reading_ts=TIMESTAMP,
    sensor_temp=DOUBLE,
    sensor_humidity=DOUBLE,
)
_FORECAST_COLUMNS = dict(api_temp=DOUBLE, api_humidity=DOUBLE, reply_id=BIGINT)
_SENSOR_WEATHER_LAYOUT = Layout(
    struct(**_MESSAGE_COLUMNS, **_FORECAST_COLUMNS),
    "Each message with the forecast in force",
    day_column="reading_date",
    time_column="reading_ts",
    cluster_by=["region_id", "reading_ts"],
)
_CANDIDATES_LAYOUT = Layout(
    struct(
        region_id=BIGINT,
        fetch_ts=TIMESTAMP,
        issued_at=TIMESTAMP,
        valid_from=TIMESTAMP,
        place=BIGINT,
        **_FORECAST_COLUMNS,
    ),
    "The forecasts that were in force at some time",
    day_column="fetch_date",
    time_column="fetch_ts",
)


def track_current_forecast(
    warehouse: Warehouse,
    replies: DataFrame,
    every: str | None = DEFAULT_INTERVAL,
    dimensions: StarSchema | None = None,
) -> StreamingQuery:
    """Maintain the latest forecast and a version count per region and slot in ``live_forecast``.

    Each micro-batch rewrites only the date partitions covered by its forecasts.
    """
    order_columns = ["fetched_at", *_TIE_BREAK]

    def get_latest_forecasts(candidates_df: DataFrame) -> DataFrame:
        latest_forecast = max_by(
            F.struct(*FORECAST_VALUES, *order_columns), F.struct(*order_columns)
        )
        merged_df = candidates_df.groupBy(*SLOT_KEY).agg(
            latest_forecast.alias("newest"), F.sum("versions").alias("versions")
        )
        return merged_df.select(*SLOT_KEY, "newest.*", "versions")

    slots_df = forecast_slots(
        parse_replies(filter_known_regions(replies, (dimensions or warehouse).regions))
    )
    version_count = lit(1).cast("bigint").alias("versions")
    slots_df = slots_df.filter(isnotnull("fetch_ts")).select(
        *SLOT_KEY, *FORECAST_VALUES, *order_columns, version_count
    )
    description = "The newest forecast per region and slot"
    layout = Layout(
        slots_df.schema, description, day_column="fetch_date", time_column="fetch_ts"
    )
    return keep_merged(
        warehouse, CURRENT_FORECAST, slots_df, get_latest_forecasts, layout, every
    )


def read_current_forecast(warehouse: Warehouse) -> DataFrame:
    """Return the forecasts maintained by ``track_current_forecast``, each with its source ``reply_id``."""
    return warehouse.read(CURRENT_FORECAST).select(
        *SLOT_KEY, *FORECAST_VALUES, "reply_id", "fetched_at", "versions"
    )


def pair_with_forecasts(
    warehouse: Warehouse,
    messages: DataFrame,
    replies: DataFrame,
    every: str | None = DEFAULT_INTERVAL,
    dimensions: StarSchema | None = None,
) -> StreamingQuery:
    """Join each message to the latest forecast as of its reading time and write it to ``live_sensor_weather``.

    Either side can arrive arbitrarily late, so a watermarked stream-stream join would lose matches.
    The streams are unioned into one query instead. Each message is written immediately with the best
    available forecast and updated if a late-arriving response provides a better match.
    """
    regions_df = (dimensions or warehouse).regions
    target_table = warehouse.ensure_table(SENSOR_WEATHER, _SENSOR_WEATHER_LAYOUT)
    forecast_table = warehouse.ensure_table(
        f"{SENSOR_WEATHER}_forecasts", _CANDIDATES_LAYOUT
    )

    def process_batch(batch_df: DataFrame, load_key: LoadKey) -> None:
        if target_table.has(load_key):
            return
        new_forecasts_df = materialize(
            _extract_candidate_forecasts(batch_df.filter(isnotnull("reply_id"))),
            "forecasts",
        )
        if days := forecast_table.days_of(new_forecasts_df):
            partitions = forecast_table.parts(days)
            forecast_table.rewrite(
                partitions,
                select_candidate_forecasts(
                    new_forecasts_df.unionByName(
                        _forecasts(forecast_table, partitions)
                    ),
                    _TIE_BREAK,
                ),
                load_key,
            )
        stale_partitions = _find_stale_partitions(
            target_table,
            new_forecasts_df,
            _get_forecasts_near_days(forecast_table, days),
        )
        messages_df = (
            batch_df.filter(isnull("reply_id"))
            .select(*_MESSAGE_COLUMNS)
            .union(target_table.read(stale_partitions).select(*_MESSAGE_COLUMNS))
        )
        target_table.rewrite(
            stale_partitions,
            _join_forecasts(
                messages_df,
                _get_forecasts_near_days(
                    forecast_table, target_table.days_of(messages_df)
                ),
            ),
            load_key,
        )

    sensor_df = (
        with_region_id(messages, regions_df)
        .dropna(subset=["region_id", "reading_ts"])
        .withColumnsRenamed(
            {"temperature_c": "sensor_temp", "humidity_pct": "sensor_humidity"}
        )
        .select(*_MESSAGE_COLUMNS)
    )
    combined_df = sensor_df.unionByName(
        filter_known_regions(replies, regions_df), allowMissingColumns=True
    )
    return start_stream(warehouse, SENSOR_WEATHER, combined_df, process_batch, every)


def _extract_candidate_forecasts(replies: DataFrame) -> DataFrame:
    column_mapping = {
        "fetched_at": "issued_at",
        "temperature_c": "api_temp",
        "humidity_pct": "api_humidity",
    }
    slots_df = forecast_slots(parse_replies(replies)).withColumnsRenamed(column_mapping)
    return select_candidate_forecasts(
        slots_df.select(*SLOT_KEY, "issued_at", "place", *_FORECAST_COLUMNS), _TIE_BREAK
    )


def _forecasts(
    forecast_table: Table, partitions: Iterable[TablePartition]
) -> DataFrame:
    return forecast_table.read(partitions).drop("fetch_date")


def _get_forecasts_near_days(forecast_table: Table, days: set[date]) -> DataFrame:
    """Return the forecasts for ``days`` and the adjacent days, since a slot may span midnight."""
    return _forecasts(
        forecast_table,
        forecast_table.parts(
            {day + timedelta(days=offset) for day in days for offset in (-1, 0, 1)}
        ),
    )


def _join_forecasts(messages: DataFrame, forecasts_df: DataFrame) -> DataFrame:
    # If the latest applicable forecast is too old, all others are too, so check the age after the join.
    age_micros = unix_micros("reading_ts") - unix_micros("forecast.issued_at")
    forecast_exprs = (
        when(age_micros <= to_micros(MAX_FORECAST_AGE), col(f"forecast.{name}")).alias(
            name
        )
        for name in _FORECAST_COLUMNS
    )
    return join_forecast_as_of(messages, forecasts_df, _TIE_BREAK).select(
        *messages.columns, *forecast_exprs
    )


def _find_stale_partitions(
    target_table: Table, new_forecasts_df: DataFrame, forecasts_df: DataFrame
) -> list[TablePartition]:
    """Return the partitions containing a message whose best match has changed because of the new forecasts.

    Only the regions and hours for which a new forecast is now a candidate are rejoined.
    """
    if not target_table.parts():
        return []
    valid_hours = sequence(
        period_number("valid_from", HOUR),
        period_number("fetch_ts", HOUR) + SLOT_LENGTH // HOUR,
    )
    new_candidates_df = new_forecasts_df.join(forecasts_df, _TIE_BREAK, "left_semi")
    region_hours_df = materialize(
        new_candidates_df.select(
            "region_id", explode(valid_hours).alias("hour")
        ).distinct(),
        "region-hours",
    )
    min_hour, max_hour, region_ids = region_hours_df.agg(
        F.min("hour"), F.max("hour"), collect_set("region_id")
    ).first()
    if min_hour is None:
        return []
    time_range = from_unix_micros(min_hour * to_micros(HOUR)), from_unix_micros(
        (max_hour + 1) * to_micros(HOUR)
    )
    existing_df = target_table.read_between(*time_range, with_batch=True).filter(
        col("region_id").isin(region_ids)
    )
    existing_df = existing_df.select(
        BATCH,
        "reading_date",
        "region_id",
        "reading_ts",
        col("reply_id").alias("stored"),
    )
    with_hour_df = existing_df.withColumn("hour", period_number("reading_ts", HOUR))
    affected_df = join_lookup(
        with_hour_df, region_hours_df, ["region_id", "hour"], "left_semi"
    ).drop("hour")
    changed_df = _join_forecasts(affected_df, forecasts_df).filter(
        ~col("reply_id").eqNullSafe(col("stored"))
    )
    return [
        TablePartition(*row)
        for row in changed_df.select(BATCH, "reading_date").distinct().collect()
    ]
