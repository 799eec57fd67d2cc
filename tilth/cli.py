"""Command-line interface. Each ``@command`` function is a subcommand, and its parameters are the options."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from functools import partial
from types import NoneType, UnionType
from typing import Literal, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tilth import schemas
from tilth.dataset import Dataset
from tilth.jobs import (
    cleaning,
    dashboard,
    history,
    loads,
    maintenance,
    merges,
    repairs,
    setup,
    verification,
)
from tilth.jobs import rebuild as rebuilding
from tilth.models import crop_recommendation, yield_prediction, yield_sequence
from tilth.plans import json_loads
from tilth.queries import discover_queries
from tilth.session import build_session
from tilth.sources.landing import read_lines, read_records, stream_records
from tilth.streaming import incidents, ingest, live_views, weather
from tilth.streaming.runner import CATCH_UP, DEFAULT_INTERVAL
from tilth.streaming.warehouse_views import WarehouseViews
from tilth.warehouse.star import (
    CROPS,
    FARMS,
    HARVESTS,
    READINGS,
    REGIONS,
    MissingTableError,
    Period,
)
from tilth.warehouse.table import ConcurrentWriteError
from tilth.warehouse.warehouse import Warehouse

log = logging.getLogger(__name__)

RecordFormat = Literal["parquet", "json", "csv"]
_COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def init(
    spark,
    warehouse: str,
    regions: str,
    database: str | None = None,
    records: RecordFormat = "parquet",
):
    """Create the six tables if they do not exist and seed the regions."""
    setup.create_warehouse(
        spark,
        warehouse,
        read_records(spark, regions, REGIONS.layout.schema, records),
        database,
    )


@command
def import_dataset(spark, warehouse: str, dataset: str, database: str | None = None):
    """Initialize a warehouse from the stored tables and crop samples in a dataset folder."""
    source = Dataset(spark, dataset)
    target = setup.create_warehouse(spark, warehouse, source.regions, database)
    source.copy_into(
        target, *(table for table in source.stored_names if table is not REGIONS)
    )
    loads.load_crops(target, source.crop_file)
    return verification.inventory(target)


@command
def rebuild(
    spark,
    warehouse: str,
    raw: str,
    database: str,
    delivery: str = "initial",
    records: RecordFormat = "parquet",
):
    """Build a warehouse from the regions, farms, crops, weather and sensors folders under RAW."""
    rebuilding.rebuild(
        rebuilding.RawDeliveries.in_folder(spark, raw, records),
        warehouse,
        database,
        delivery,
    )
    return spark.table(f"{database}.vw_zone_summary")


@command
def clean(
    spark,
    kind: Literal["farms", "crops"],
    raw: str,
    output: str,
    drop_copies: bool = False,
):
    """Clean raw CSV files and show their null counts. Crop samples are deduplicated only with --drop-copies."""
    rules = cleaning.FILE_KINDS[kind]
    if drop_copies:
        rules = replace(rules, drops_copies=True)
    return cleaning.clean_folder(spark, raw, output, rules).null_counts


@command
def load_star(
    spark,
    warehouse: Warehouse,
    farms: str,
    crops: str,
    delivery: str,
    skip_farms: bool = False,
    skip_crops: bool = False,
    skip_harvests: bool = False,
):
    """Load farms, crop profiles and harvests from the output folders of the clean command."""
    skipped_tables = [
        table
        for table, skip in (
            (FARMS, skip_farms),
            (CROPS, skip_crops),
            (HARVESTS, skip_harvests),
        )
        if skip
    ]
    return loads.load_star(
        warehouse,
        _read_cleaned(spark, farms, "farms"),
        _read_cleaned(spark, crops, "crops"),
        delivery,
        skipped_tables,
    )


@command
def load_weather(
    spark,
    warehouse: Warehouse,
    replies: str,
    delivery: str,
    records: RecordFormat = "parquet",
):
    """Append forecast slots from the weather API responses in a landing folder."""
    loads.load_weather(
        warehouse,
        read_records(spark, replies, schemas.WEATHER_REPLY, records),
        delivery,
    )


@command
def load_messages(
    spark,
    warehouse: Warehouse,
    messages: str,
    delivery: str,
    records: RecordFormat = "parquet",
):
    """Enrich and append a backlog of sensor messages."""
    loads.load_messages(
        warehouse,
        read_records(spark, messages, schemas.SENSOR_MESSAGE, records),
        delivery,
    )


@command
def load_json(
    spark,
    warehouse: Warehouse,
    lines: str,
    delivery: str,
    max_bad_lines: int = json_loads.MAX_BAD_LINES,
):
    """Append readings from a folder of JSON Lines files, treating each file as a separate load."""
    lines_df = read_lines(spark, lines).withColumnRenamed("file_id", "load_id")
    loads.load_json_lines(warehouse, lines_df, delivery, max_bad_lines)


@command
def load_history(
    spark, warehouse: Warehouse, farms: str, start: datetime, step_minutes: int = 20
):
    """Backfill an empty readings table with a week of history generated from a cleaned farm file."""
    loads.load_history(
        warehouse,
        _read_cleaned(spark, farms, "farms"),
        start,
        timedelta(minutes=step_minutes),
    )


@command
def merge_farms(spark, warehouse: Warehouse, farms: str, delivery: str | None = None):
    """Merge a cleaned farm file into the registry."""
    return (
        merges.merge_farms(warehouse, _read_cleaned(spark, farms, "farms"), delivery)
        .groupBy("merge_action")
        .count()
    )


@command
def merge_forecasts(
    spark, warehouse: Warehouse, replies: str, records: RecordFormat = "parquet"
):
    """Merge weather API responses, keeping only the latest forecast per region and slot."""
    responses_df = read_records(spark, replies, schemas.WEATHER_REPLY, records)
    return merges.merge_forecasts(warehouse, responses_df).groupBy("origin").count()


@command
def merge_messages(
    spark,
    warehouse: Warehouse,
    messages: str,
    delivery: str | None = None,
    records: RecordFormat = "parquet",
):
    """Merge late, resent and corrected sensor messages into the readings table."""
    messages_df = read_records(spark, messages, schemas.SENSOR_MESSAGE, records)
    return (
        merges.merge_messages(warehouse, messages_df, delivery)
        .groupBy("merge_action")
        .count()
    )


@command
def renumber(spark, warehouse: Warehouse):
    """Deduplicate readings and assign new consecutive IDs."""
    repairs.renumber_readings(warehouse)


@command
def repair_timestamps(spark, warehouse: Warehouse):
    """Redistribute readings loaded with a single timestamp across the preceding week."""
    return repairs.repair_flat_timestamps(warehouse).groupBy("old_ts").count()


@command
def roll_up(spark, warehouse: Warehouse):
    """Update the daily summary per farm. Run this before the expire command."""
    maintenance.roll_up_farm_days(warehouse)


@command
def expire(
    spark,
    warehouse: Warehouse,
    table: str = READINGS.name,
    as_of: date | None = None,
    keep_days: int = maintenance.RETENTION_DAYS,
):
    """Remove a table's date partitions that are older than the retention period."""
    return maintenance.expire_days(
        warehouse.table(table), as_of or datetime.now(UTC).date(), keep_days
    )


@command
def compact(
    spark,
    warehouse: Warehouse,
    table: str = READINGS.name,
    open_from: date | None = None,
    file_bytes: int = maintenance.TARGET_FILE_BYTES,
):
    """Compact small files in a table's closed date partitions."""
    return maintenance.compact_days(warehouse.table(table), open_from, file_bytes)


@command
def build_history(
    spark, warehouse: Warehouse, archive: str, records: RecordFormat = "parquet"
):
    """Rebuild the weekly history from archived and current readings."""
    history.build_season_history(
        warehouse, read_records(spark, archive, schemas.READING_RECORD, records)
    )


@command
def list_unused(spark, warehouse: Warehouse):
    """Print the folders and files no longer referenced by any table, one per line."""
    for table in warehouse.tables():
        for path in table.unused_paths():
            print(path)


@command
def export(
    spark,
    warehouse: Warehouse,
    output: str,
    start: datetime | None = None,
    end: datetime | None = None,
    compression: maintenance.Compression = "gzip",
):
    """Export readings as JSON Lines, optionally filtered to [START, END), and print the output path."""
    print(
        maintenance.export_readings(
            warehouse.readings_in(_period(start, end)), output, compression
        )
    )


@command
def publish_views(spark, warehouse: Warehouse, with_recent: bool = False):
    """Create or replace the five catalog views. With --with-recent, also publish the latest 500 anomalies."""
    setup.publish_views(warehouse, with_recent)


@command
def follow_views(
    spark, warehouse: Warehouse, every: str = DEFAULT_INTERVAL, catch_up: bool = False
):
    """Keep the live views in sync with the stored readings until interrupted, or refresh once with --catch-up."""
    views = WarehouseViews(warehouse)
    if warehouse.database:
        views.publish()
    if catch_up:
        return views.refresh()
    streaming_query = views.follow(every)
    return _run_until_interrupted(streaming_query, streaming_query.stop)


@command
def refresh_dashboard(
    spark,
    warehouse: Warehouse,
    soil_tests: str,
    start: datetime | None = None,
    end: datetime | None = None,
    records: RecordFormat = "parquet",
):
    """Rebuild the eight panel tables, optionally filtering readings to [START, END)."""
    soil_tests_df = read_records(spark, soil_tests, schemas.SOIL_TEST, records)
    return dashboard.refresh_dashboard(
        warehouse, soil_tests_df, period=_period(start, end)
    )


@command
def verify(spark, warehouse: Warehouse):
    """Run the post-load data quality checks. Exit with status 1 if any check fails."""
    report = verification.verify(warehouse)
    report.show(truncate=False)
    verification.log_previews(warehouse)
    return 0 if report.filter(~col("passed")).isEmpty() else 1


@command
def sql(spark, warehouse: Warehouse, text: str, output: str | None = None):
    """Run Spark SQL against the warehouse's tables and views, using unqualified names."""
    setup.register_temp_views(warehouse)
    return _write_or_return(spark.sql(text), output)


@command
def query(
    spark,
    name: str,
    folder: str,
    region: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    output: str | None = None,
):
    """Run a named query on a dataset or a warehouse."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name}; choose one of {', '.join(sorted(queries))}"
        )
    filters = {
        key: value
        for key, value in (("region", region), ("period", _period(start, end)))
        if value
    }
    for key in filters.keys() - inspect.signature(queries[name]).parameters:
        raise ValueError(f"{name} has no {key} filter")
    return _write_or_return(queries[name](spark, folder, **filters), output)


@command
def train_crops(spark, crops: str, model: str):
    """Train the crop recommender on a cleaned crop file."""
    return crop_recommendation.train(_read_cleaned(spark, crops, "crops"), model).report


@command
def recommend_crops(spark, crops: str, model: str, output: str | None = None):
    """Recommend a crop for each sample in a cleaned crop file."""
    return _write_or_return(
        crop_recommendation.recommend(_read_cleaned(spark, crops, "crops"), model),
        output,
    )


@command
def train_yield(spark, warehouse: Warehouse, model: str, in_season: bool = False):
    """Train the yield model. With --in-season, train the sensor time series model instead."""
    if in_season:
        return yield_sequence.train(
            warehouse.readings, warehouse.harvests, model
        ).report
    return yield_prediction.train(warehouse.harvests, warehouse.farms, model).report


@command
def predict_yield(
    spark,
    warehouse: Warehouse,
    model: str,
    in_season: bool = False,
    seasons: str | None = None,
    output: str | None = None,
):
    """Predict yield per harvest. With --in-season, predict per week for the stored seasons or SEASONS (Parquet)."""
    if in_season:
        seasons_df = (
            read_records(spark, seasons, HARVESTS.layout.schema)
            if seasons
            else warehouse.harvests
        )
        return _write_or_return(
            yield_sequence.forecast(warehouse.readings, seasons_df, model), output
        )
    return _write_or_return(
        yield_prediction.predict(warehouse.harvests, warehouse.farms, model), output
    )


@command
def stream(
    spark,
    warehouse: Warehouse,
    job: Literal[
        "ingest",
        "resends",
        "metrics",
        "latest",
        "zones",
        "anomalies",
        "trend",
        "incidents",
        "forecast",
        "pairs",
    ],
    messages: str | None = None,
    replies: str | None = None,
    every: str = DEFAULT_INTERVAL,
    catch_up: bool = False,
    files_per_batch: int | None = None,
    records: RecordFormat = "parquet",
):
    """Stream from landing folders or appended readings until interrupted. With --catch-up, stop after the backlog."""

    def stream_landing_folder(option: str, folder: str | None, schema) -> DataFrame:
        if not folder:
            raise ValueError(f"the {job} stream needs --{option}")
        return stream_records(spark, folder, schema, records, files_per_batch)

    def stream_messages() -> DataFrame:
        return stream_landing_folder("messages", messages, schemas.SENSOR_MESSAGE)

    def stream_weather() -> DataFrame:
        return stream_landing_folder("replies", replies, schemas.WEATHER_REPLY)

    def stream_readings() -> DataFrame:
        return (
            warehouse.table(READINGS)
            .stream_appends(files_per_batch)
            .select(*READINGS.columns)
        )

    interval = CATCH_UP if catch_up else every
    if job == "ingest":
        ingest_stream = ingest.IngestStream(warehouse, stream_messages(), interval)
        return _run_until_interrupted(ingest_stream.query, ingest_stream.stop)
    start_query, *sources = {
        "resends": (
            partial(
                ingest.drop_resends,
                forget_after=timedelta(days=maintenance.RETENTION_DAYS),
            ),
            stream_messages,
        ),
        "metrics": (ingest.track_ingest_metrics, stream_messages),
        "latest": (live_views.track_newest_readings, stream_readings),
        "zones": (live_views.track_zone_summary, stream_readings),
        "anomalies": (live_views.feed_anomalies, stream_readings),
        "trend": (live_views.track_sensor_trend, stream_readings),
        "incidents": (incidents.track_incidents, stream_readings),
        "forecast": (weather.track_current_forecast, stream_weather),
        "pairs": (weather.pair_with_forecasts, stream_messages, stream_weather),
    }[job]
    streaming_query = start_query(
        warehouse, *(source() for source in sources), interval
    )
    return _run_until_interrupted(streaming_query, streaming_query.stop)


def _period(start: datetime | None, end: datetime | None) -> Period | None:
    bounds = {
        name: timestamp
        for name, timestamp in (("start", start), ("end", end))
        if timestamp
    }
    return Period(**bounds) if bounds else None


def _read_cleaned(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return cleaning.Cleaned(spark, folder, cleaning.FILE_KINDS[kind]).loadable


def _write_or_return(df: DataFrame, output: str | None) -> DataFrame | None:
    """Write ``df`` to the new Parquet folder ``output``, or return it for display if ``output`` is None."""
    if output is None:
        return df
    df.write.parquet(output)
    return None


def _run_until_interrupted(
    streaming_query: StreamingQuery, stop: Callable[[], object]
) -> None:
    interrupted = threading.Event()
    previous_handlers = {
        sig: signal.signal(sig, lambda *_: interrupted.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not (interrupted.is_set() or streaming_query.awaitTermination(1)):
            pass
    finally:
        stop()
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)


def _option_kwargs(parameter: inspect.Parameter) -> dict:
    """Build the ``add_argument`` keyword arguments for a command parameter."""
    param_type = parameter.annotation
    default = parameter.default
    if param_type is bool:
        return {"action": "store_true"}
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    parsers = {int: int, date: date.fromisoformat, datetime: datetime.fromisoformat}
    kwargs = (
        {"choices": get_args(param_type)}
        if get_origin(param_type) is Literal
        else {"type": parsers.get(param_type, str)}
    )
    if default is inspect.Parameter.empty:
        return {**kwargs, "required": True}
    return {
        **kwargs,
        "default": default,
        "help": None if default is None else f"default: {default}",
    }


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tilth", description="A farm-sensor warehouse on Spark."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=100,
        metavar="ROWS",
        help="rows of a result to print",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_option_kwargs(parameter)
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_parser().parse_args(argv))
    function = _COMMANDS[options.pop("command")]
    max_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tilth").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session()
    try:
        if function.__annotations__.get("warehouse") is Warehouse:
            options["warehouse"] = Warehouse(spark, options["warehouse"])
        result = function(spark, **options)
    except (
        AnalysisException,
        MissingTableError,
        ConcurrentWriteError,
        FileNotFoundError,
        ValueError,
    ) as error:
        log.error("%s", error)
        return 2
    if isinstance(result, DataFrame):
        result.show(max_rows, truncate=False)
        return 0
    return result or 0
