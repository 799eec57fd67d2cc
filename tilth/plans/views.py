"""The five analytical views. See ``tilth.warehouse.stored_views`` for the versions exposed to SQL clients."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc,
    isnotnull,
    lit,
    spark_partition_id,
)

from tilth.functions.agronomy import (
    FLAG_COLUMNS,
    SEVERITY_LEVELS,
    LOG_SEVERITY,
    MONITORED_MEASURES,
    Severity,
)
from tilth.functions.means import mean_of_parts, mean_parts
from tilth.operators.joins import join_lookup, join_skewed
from tilth.operators.selection import get_latest_rows, prefilter_latest
from tilth.operators.sizing import is_large
from tilth.plans.dimensions import NUTRIENTS, PRACTICES
from tilth.plans.regions import (
    ALL_REGIONS,
    RegionScope,
    region_lookup,
    with_region_name,
)
from tilth.scratch import materialize
from tilth.warehouse.star import READINGS

RECENT_ANOMALY_LIMIT = 500

# Number of salt buckets used to spread a farm's tied latest readings across tasks.
TIE_SALT_BUCKETS = 32

# Measures shown on the live cards and in the zone summary, keyed by short name.
CONDITION_MEASURES = {
    "moisture": "soil_moisture_pct",
    "temp": "temperature_c",
    "humidity": "humidity_pct",
    "ndvi": "ndvi_index",
}


def newest_per_farm(readings: DataFrame, farms: DataFrame | None = None) -> DataFrame:
    """Return each farm's latest readings, including ties, joined to ``farms`` if provided.

    The readings are scanned once, and each task emits only its local latest rows per farm. These are
    ranked on a salted key, which keeps a hot farm's ties distributed and leaves few candidates to compare.
    """
    salted = readings.dropna(subset=["farm_id", "reading_ts"]).withColumn(
        "_part", spark_partition_id() % TIE_SALT_BUCKETS
    )
    candidates = materialize(
        get_latest_per_group(salted, "farm_id", "_part").drop("_part"), "newest"
    )
    max_timestamps = candidates.groupBy("farm_id").agg(
        F.max("reading_ts").alias("_newest")
    )
    is_latest = col("reading_ts") == col("_newest")
    latest = join_skewed(candidates, max_timestamps, ["farm_id"], where=is_latest).drop(
        "_newest"
    )
    return latest if farms is None else join_skewed(latest, farms, ["farm_id"])


def get_latest_per_group(readings: DataFrame, *keys: str) -> DataFrame:
    """Return the latest readings per group, including ties. Spark prunes each task's rows before the shuffle."""
    if is_large(readings):
        # Prefilter, because Spark sorts each task's entire input in order to prune it.
        readings = prefilter_latest(readings, keys, "reading_ts")
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc("reading_ts")))
    return readings.withColumn("_place", rank).filter(col("_place") == 1).drop("_place")


def latest_readings(
    readings: DataFrame, farms: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return the latest readings of registered farms, omitting farms whose latest reading has no known region."""
    latest = newest_per_farm(
        readings.select(*READINGS.columns), farms.select("farm_id", *PRACTICES)
    )
    region_names = region_lookup(regions).withColumnRenamed(
        "region_name", "rg_region_name"
    )
    return latest.join(region_names, "region_id").select(
        *READINGS.columns, *PRACTICES, "rg_region_name"
    )


def farm_totals(
    readings: DataFrame, *extra_keys: str, **extra_measures: str
) -> DataFrame:
    """Pre-aggregate readings per region and farm for the zone summary."""
    return readings.groupBy("region_id", "farm_id", *extra_keys).agg(
        count("*").alias("readings"),
        F.sum("anomaly_flag").alias("anomalies"),
        *mean_parts(**CONDITION_MEASURES, **extra_measures),
    )


def harvest_totals(harvests: DataFrame) -> DataFrame:
    """Pre-aggregate harvests per farm for the zone summary."""
    return harvests.groupBy("farm_id").agg(
        count("*").alias("harvests"), *mean_parts(crop_yield="yield_kg_per_ha")
    )


def aggregate_zone_sums(
    reading_totals: DataFrame, yield_totals: DataFrame
) -> DataFrame:
    """Compute per-region sums that are additive across batches.

    The ``farms`` column of ``reading_totals`` is each row's contribution to the farm count.

    The zone summary is defined over all reading-harvest pairs of the same farm. To avoid this
    many-to-many join, each side is pre-aggregated per farm and weighted by the other side's row count.
    """
    weights = {
        **dict.fromkeys(CONDITION_MEASURES, "harvests"),
        "crop_yield": "readings",
    }
    weighted_sums = (
        F.sum(col(weight).cast("double") * col(f"{name}_{suffix}")).alias(
            f"{name}_{suffix}"
        )
        for name, weight in weights.items()
        for suffix in ("sum", "count")
    )
    anomalies = F.sum(col("anomalies") * col("harvests")).alias("anomalies")
    joined = reading_totals.join(yield_totals, "farm_id", "left").fillna(
        {"harvests": 1}
    )
    return joined.groupBy("region_id").agg(
        F.sum("farms").alias("farms"), anomalies, *weighted_sums
    )


def zones_from_sums(sums: DataFrame, regions: DataFrame) -> DataFrame:
    """Build the zone summary from ``aggregate_zone_sums`` output with one row per region."""
    decimals = {"moisture": 2, "temp": 2, "humidity": 2, "ndvi": 3}
    return with_region_name(sums, regions).select(
        "region_name",
        col("farms").alias("active_farms"),
        *(
            F.round(mean_of_parts(name), decimals[name]).alias(f"avg_{name}")
            for name in CONDITION_MEASURES
        ),
        col("anomalies").alias("anomaly_count"),
        F.round(mean_of_parts("crop_yield"), 1).alias("avg_yield"),
    )


def zones_from_totals(
    reading_totals: DataFrame, regions: DataFrame, harvests: DataFrame
) -> DataFrame:
    """Build the zone summary from ``farm_totals`` output."""
    with_farm_count = reading_totals.withColumn(
        "farms", isnotnull("farm_id").cast("int")
    )
    return zones_from_sums(
        aggregate_zone_sums(with_farm_count, harvest_totals(harvests)), regions
    )


def zone_summary(
    readings: DataFrame, regions: DataFrame, harvests: DataFrame
) -> DataFrame:
    """Summarize active farms, mean conditions, anomalies and reading-weighted yield per region."""
    return zones_from_totals(farm_totals(readings), regions, harvests)


def anomaly_log(
    readings: DataFrame,
    regions: DataFrame,
    severity: Severity = LOG_SEVERITY,
    scope: RegionScope = ALL_REGIONS,
) -> DataFrame:
    """Return all flagged readings in known regions, with their severity. Supports streaming DataFrames."""
    return scope.select(
        with_region_name(readings.filter(col("anomaly_flag") == 1), regions)
    ).select(
        *scope.keys,
        "reading_id",
        "reading_ts",
        "region_name",
        "crop_type",
        "sensor_id",
        "farm_id",
        *MONITORED_MEASURES,
        *FLAG_COLUMNS.values(),
        severity.grade().alias("severity"),
    )


def recent_anomalies(
    readings: DataFrame, regions: DataFrame, limit: int = RECENT_ANOMALY_LIMIT
) -> DataFrame:
    """Return the latest ``limit`` rows of the anomaly log."""
    return get_latest_rows(
        anomaly_log(readings, regions), limit, "reading_ts", "reading_id"
    )


def anomalies_by_severity(readings: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the anomaly log sorted from critical to normal, newest first within each severity level."""
    severity_rank = array_position(lit(list(SEVERITY_LEVELS)), col("severity"))
    # The final sort key lets Spark split a long run of duplicates across range partitions.
    sort_keys = [
        severity_rank,
        desc("reading_ts"),
        desc("reading_id"),
        spark_partition_id(),
    ]
    return anomaly_log(readings, regions).orderBy(*sort_keys)


def yield_analysis(
    harvests: DataFrame, regions: DataFrame, farms: DataFrame, crops: DataFrame
) -> DataFrame:
    """Join each harvest to every registry row of its farm, adding ideal values for its crop and region if known."""
    join_keys = ["crop_type", "region_id"]
    ideals = crops.select(
        *join_keys,
        *(col(f"{name}_avg").alias(f"ideal_{name}") for name in NUTRIENTS),
        "ideal_ph_min",
        "ideal_ph_max",
    )
    valid_harvests = with_region_name(harvests, regions).select(
        "yield_id",
        "farm_id",
        "region_name",
        *join_keys,
        "sowing_date",
        "harvest_date",
        "total_days",
        "yield_kg_per_ha",
        "ndvi_index",
    )
    with_ideals = join_lookup(valid_harvests, ideals, join_keys, "left")
    with_practices = join_skewed(
        with_ideals, farms.select("farm_id", *PRACTICES), ["farm_id"]
    )
    return with_practices.select(
        *valid_harvests.columns, *PRACTICES, *ideals.drop(*join_keys).columns
    ).drop("region_id")


def join_sensor_weather(
    readings: DataFrame, regions: DataFrame, weather: DataFrame
) -> DataFrame:
    """Join each reading to every forecast slot for its region and day.

    The fan-out is intentional. For aggregates over these pairs, use ``plans.forecasts``, which avoids it.
    """
    sensor_readings = with_region_name(readings, regions).selectExpr(
        "region_id",
        "reading_date",
        "reading_ts",
        "region_name",
        "crop_type",
        "temperature_c AS sensor_temp",
        "humidity_pct AS sensor_humidity",
        "rainfall_mm AS sensor_rainfall",
    )
    slots = weather.selectExpr(
        "region_id",
        "fetch_date AS reading_date",
        "temperature_c AS api_temp",
        "humidity_pct AS api_humidity",
        "rainfall_mm AS api_rainfall_hourly",
        "wind_speed_ms",
    )
    return join_skewed(
        sensor_readings, slots, ["region_id", "reading_date"], "left"
    ).select(
        "reading_ts",
        "region_name",
        "crop_type",
        "sensor_temp",
        "api_temp",
        "sensor_humidity",
        "api_humidity",
        "sensor_rainfall",
        "api_rainfall_hourly",
        "wind_speed_ms",
    )
