"""Transformations that build the farm and crop dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    unix_micros,
    when,
)

from tilth.functions.numeric import round_half_even
from tilth.functions.text import title_case
from tilth.operators.ordering import number_rows
from tilth.operators.selection import first_per_key
from tilth.plans.cleaning import capitalize_crop_labels, fill_farm_defaults
from tilth.plans.regions import with_region_id

PRACTICES = ("irrigation_type", "fertilizer_type")
FARM_ATTRIBUTES = ("region_id", "latitude", "longitude", *PRACTICES)
NUTRIENTS = ("n", "p", "k")

# Maps each ideal range in a crop profile to its source column in the samples.
IDEAL_RANGES = {
    "ideal_temp": "temperature",
    "ideal_humidity": "humidity",
    "ideal_ph": "soil_ph",
    "ideal_rainfall": "rainfall",
}


def build_farm_dimension(raw_farms: DataFrame, regions: DataFrame) -> DataFrame:
    """Return one row per farm, taking all attributes from its first row in the source file."""
    cleaned_farms = fill_farm_defaults(raw_farms).filter(isnotnull("farm_id"))
    enriched_farms = with_region_id(cleaned_farms, regions).select(
        "farm_id", "src_row", *FARM_ATTRIBUTES
    )
    return first_per_key(enriched_farms, ["farm_id"], ["src_row"]).drop("src_row")


def crop_profiles(samples: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute ideal nutrients and climate per crop and region, to two decimals. Duplicate samples are included."""
    aggregations = {}
    for name in NUTRIENTS:
        aggregations |= {
            f"{name}_avg": avg(name),
            f"{name}_min": F.min(name),
            f"{name}_max": F.max(name),
        }
    for name, column in IDEAL_RANGES.items():
        aggregations |= {f"{name}_min": F.min(column), f"{name}_max": F.max(column)}
    profiles = (
        capitalize_crop_labels(samples.dropna(subset=["crop_label", "region_name"]))
        .groupBy("crop_label", "region_name")
        .agg(
            *(
                round_half_even(expr, 2).alias(name)
                for name, expr in aggregations.items()
            )
        )
    )
    return with_region_id(profiles, regions).withColumn(
        "crop_type", title_case(col("crop_label"))
    )


def build_crop_dimension(samples: DataFrame, regions: DataFrame) -> DataFrame:
    """Build the crop profiles and assign surrogate keys from 1, ordered by crop and region name."""
    return number_rows(
        crop_profiles(samples, regions), ["crop_label", "region_name"], "crop_id"
    )


def upsert_registry(existing: DataFrame, incoming: DataFrame, now: Column) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, returning one row per farm with its ``merge_action``.

    Existing rows are deduplicated to the latest per farm, with ties broken by the lowest attribute values.
    ``created_at`` is set to ``now`` only for inserted or updated farms.
    """
    sort_keys = [-unix_micros("created_at"), *map(col, FARM_ATTRIBUTES)]
    nulls_last_order = [expr for key in sort_keys for expr in (key.isNull(), key)]
    latest = first_per_key(
        existing.filter(isnotnull("farm_id")), ["farm_id"], nulls_last_order
    )
    before = latest.select(
        "farm_id", "created_at", struct(*FARM_ATTRIBUTES).alias("before")
    )
    after = incoming.select("farm_id", struct(*FARM_ATTRIBUTES).alias("after"))
    action = (
        when(isnull("before"), "inserted")
        .when(isnull("after"), "kept")
        .when(col("before") == col("after"), "unchanged")
        .otherwise("updated")
    )
    created_at = when(action.isin("inserted", "updated"), now).otherwise(
        col("created_at")
    )
    return (
        before.join(after, "farm_id", "full")
        .withColumn("current", coalesce("after", "before"))
        .select(
            "farm_id",
            "current.*",
            created_at.alias("created_at"),
            action.alias("merge_action"),
        )
    )
