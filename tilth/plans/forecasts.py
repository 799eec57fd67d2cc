"""Weather forecast selection and comparison with sensor readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    max_by,
    rint,
    sequence,
    sort_array,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from tilth.functions.agronomy import DASHBOARD_SEVERITY
from tilth.functions.means import mean_parts, pooled_mean, weighted_mean
from tilth.functions.temporal import DAY, HOUR, MICROSECOND, to_micros, period_number
from tilth.operators.joins import join_lookup
from tilth.operators.ordering import with_running_totals
from tilth.operators.selection import last_per_key
from tilth.plans.regions import filter_known_regions, with_region_name
from tilth.sources.weather_replies import SLOT_LENGTH

SLOT_KEY = ["region_id", "fetch_ts"]
FORECAST_VALUES = ("temperature_c", "humidity_pct", "wind_speed_ms", "rainfall_mm")


def merge_latest_forecasts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the most recently issued forecast per region and slot, with its ``origin``.

    ``stored`` holds weather table rows and ``incoming`` holds slots from new API replies. Incoming
    rows win ties. ``ingested_at`` is the selected forecast's issue time, and existing slots keep their id.
    """
    stored = stored.withColumns(
        {"origin": lit("stored"), "source_id": col("weather_id")}
    )
    incoming = incoming.withColumn("origin", lit("reply")).withColumnsRenamed(
        {"reply_id": "source_id", "fetched_at": "ingested_at"}
    )
    value_cols = [
        "region_name",
        *FORECAST_VALUES,
        "uv_index",
        "api_lat",
        "api_lon",
        "ingested_at",
        "origin",
    ]
    precedence = struct(
        "ingested_at", col("origin") == "reply", "source_id", "place", *FORECAST_VALUES
    )
    return (
        stored.unionByName(incoming, allowMissingColumns=True)
        .filter(isnotnull("fetch_ts"))
        .groupBy(*SLOT_KEY)
        .agg(
            F.max("weather_id").alias("weather_id"),
            max_by(struct(*value_cols), precedence).alias("winner"),
        )
        .select("weather_id", *SLOT_KEY, "winner.*")
    )


def select_candidate_forecasts(
    slots: DataFrame, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the forecasts that are the latest available at some point during their slot.

    ``slots`` must have ``region_id``, ``fetch_ts`` and ``issued_at``. Of the forecasts issued before a
    slot starts, only the latest is kept, so the result does not grow with the fetch frequency.
    """
    with_valid_from = slots.withColumn("valid_from", greatest("fetch_ts", "issued_at"))
    valid_slots = with_valid_from.filter(col("valid_from") < _slot_end(col("fetch_ts")))
    return last_per_key(
        valid_slots, [*SLOT_KEY, "valid_from"], ["issued_at", *tiebreakers]
    )


def join_forecast_as_of(
    readings: DataFrame, candidates: DataFrame, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add ``forecast``, the latest of the ``candidates`` valid at ``reading_ts``, using an as-of join.

    ``candidates`` comes from ``select_candidate_forecasts``. The few candidates per region and hour are
    collected into one array in descending precedence. Each reading therefore matches at most one row,
    and the readings need no shuffle as long as the forecasts can be broadcast.
    """
    precedence = ["issued_at", *tiebreakers]
    forecast = struct(
        *precedence, *(name for name in candidates.columns if name not in precedence)
    )
    last_hour = period_number(_slot_end(col("fetch_ts")) - lit(MICROSECOND), HOUR)
    hourly_candidates = (
        candidates.withColumn(
            "hour", explode(sequence(period_number("valid_from", HOUR), last_hour))
        )
        .groupBy("region_id", "hour")
        .agg(sort_array(collect_list(forecast), asc=False).alias("candidates"))
    )

    def is_active(slot: Column) -> Column:
        return (slot["valid_from"] <= col("reading_ts")) & (
            col("reading_ts") < _slot_end(slot["fetch_ts"])
        )

    readings_with_hour = readings.withColumn("hour", period_number("reading_ts", HOUR))
    return join_lookup(
        readings_with_hour, hourly_candidates, ["region_id", "hour"], "left"
    ).select(
        *readings.columns, get(F.filter("candidates", is_active), 0).alias("forecast")
    )


def _slot_end(start: Column) -> Column:
    return timestamp_micros(unix_micros(start) + to_micros(SLOT_LENGTH))


def sensor_bias(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare each sensor's temperatures with the forecast valid at the time of each reading."""
    tiebreakers = ["fetch_ts", "api_temp"]
    slots = weather.select(
        *SLOT_KEY,
        col("ingested_at").alias("issued_at"),
        col("temperature_c").alias("api_temp"),
    ).dropna()
    observed = readings.select(
        "sensor_id", "region_id", "reading_ts", "temperature_c"
    ).dropna()
    joined = join_forecast_as_of(
        observed, select_candidate_forecasts(slots, tiebreakers), tiebreakers
    )
    sensor_temp = when(isnotnull("api_temp"), col("temperature_c"))
    return (
        joined.select("sensor_id", "temperature_c", "forecast.api_temp")
        .groupBy("sensor_id")
        .agg(
            count("api_temp").alias("pairs"),
            avg(sensor_temp).alias("avg_sensor_temp"),
            avg("api_temp").alias("avg_api_temp"),
            avg(F.abs(sensor_temp - col("api_temp"))).alias("mean_abs_gap"),
        )
        .filter(col("pairs") > 0)
    )


def compare_daily_weather(
    readings: DataFrame, weather: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compare sensor readings with forecasts per region and day.

    The mean absolute temperature difference covers all reading-slot pairs without materializing them.
    With a day's temperatures sorted, a reading's total distance to all slots is derived from the
    running count and sum of the forecast temperatures below it.
    """
    day_keys = ["region_id", "reading_date"]
    sensor_totals = readings.groupBy(*day_keys, "temperature_c").agg(
        count("*").alias("readings"), *mean_parts(sensor_humidity="humidity_pct")
    )
    forecast_totals = weather.groupBy(
        "region_id", col("fetch_date").alias("reading_date"), "temperature_c"
    ).agg(
        count("*").alias("slots"),
        *mean_parts(api_temp="temperature_c", api_humidity="humidity_pct"),
    )
    totals = sensor_totals.unionByName(
        forecast_totals, allowMissingColumns=True
    ).dropna(subset=day_keys)
    cols = ["api_temp_count", "api_temp_sum"]
    cumulative = with_running_totals(
        totals.fillna(0, cols), day_keys, "temperature_c", rint("temperature_c"), cols
    )

    below_minus_above = {
        name: 2 * col(f"running_{name}") - col(f"total_{name}") for name in cols
    }
    total_distance = (
        col("temperature_c") * below_minus_above["api_temp_count"]
        - below_minus_above["api_temp_sum"]
    )
    return (
        with_region_name(cumulative, regions)
        .withColumn("gap", try_divide(F.abs(total_distance), "total_api_temp_count"))
        .groupBy("region_name", "reading_date")
        .agg(
            F.sum("readings").alias("readings"),
            zeroifnull(F.sum("slots")).alias("slots"),
            weighted_mean("temperature_c", "readings").alias("sensor_temp"),
            pooled_mean("api_temp").alias("api_temp"),
            pooled_mean("sensor_humidity").alias("sensor_humidity"),
            pooled_mean("api_humidity").alias("api_humidity"),
            weighted_mean("gap", "readings").alias("mean_abs_temp_gap"),
        )
        .filter(isnotnull("readings"))
    )


def forecast_error_by_lead_time(
    slots: DataFrame, readings: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute forecast temperature MAE and RMSE against hourly sensor means, per region and lead time in days."""
    observed = (
        readings.dropna(subset=["region_id", "reading_ts", "temperature_c"])
        .groupBy("region_id", period_number("reading_ts", HOUR).alias("hour"))
        .agg(avg("temperature_c").alias("observed"))
    )
    lead_micros = unix_micros("fetch_ts") - unix_micros("fetched_at")
    forecasts = slots.filter((lead_micros >= 0) & isnotnull("temperature_c")).select(
        "region_id",
        period_number("fetch_ts", HOUR).alias("hour"),
        floor(lead_micros / to_micros(DAY)).alias("lead_days"),
        "temperature_c",
    )
    error = col("temperature_c") - col("observed")
    return (
        with_region_name(
            join_lookup(forecasts, observed, ["region_id", "hour"]), regions
        )
        .groupBy("region_name", "lead_days")
        .agg(
            count("*").alias("forecasts"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def irrigation_demand(
    readings: DataFrame,
    weather: DataFrame,
    regions: DataFrame,
    moisture_threshold: float = DASHBOARD_SEVERITY.warning_moisture,
) -> DataFrame:
    """Compute mean evapotranspiration (ET0), minimum soil moisture and forecast rainfall per farm and day.

    ``needs_water`` is true when the minimum moisture is below ``moisture_threshold`` and no rain is forecast.
    """
    forecasts = weather.select(*SLOT_KEY, "fetch_date", "ingested_at", "rainfall_mm")
    daily_rainfall = (
        last_per_key(
            forecasts, [*SLOT_KEY, "fetch_date"], ["ingested_at", "rainfall_mm"]
        )
        .groupBy("region_id", col("fetch_date").alias("reading_date"))
        .agg(F.sum("rainfall_mm").alias("forecast_rain_mm"))
    )
    daily_farm_stats = (
        filter_known_regions(
            readings.dropna(subset=["farm_id", "reading_date"]), regions
        )
        .groupBy("farm_id", "region_id", "reading_date")
        .agg(
            avg("et0_computed").alias("avg_et0"),
            F.min("soil_moisture_pct").alias("min_moisture"),
        )
    )
    needs_water = (col("min_moisture") < moisture_threshold) & (
        zeroifnull("forecast_rain_mm") == 0
    )
    return join_lookup(
        daily_farm_stats, daily_rainfall, ["region_id", "reading_date"], "left"
    ).withColumn("needs_water", coalesce(needs_water, lit(False)))
