"""Outlier detection using interquartile range (IQR) fences, and a comparison of the fixed severity rules."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    countDistinct,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from tilth.functions.agronomy import (
    DASHBOARD_SEVERITY,
    LOG_SEVERITY,
    MONITORED_MEASURES,
)
from tilth.functions.numeric import is_finite
from tilth.operators.columns import union_all
from tilth.operators.joins import join_lookup
from tilth.operators.quantiles import exact_quantiles, quantile, rank_values
from tilth.plans.regions import filter_known_regions, with_region_name
from tilth.schemas import MEASURES
from tilth.scratch import materialize

# Tukey's fences lie this many interquartile ranges beyond the quartiles.
FENCE_FACTOR = 1.5
QUARTILES = {"q1": 0.25, "q3": 0.75}

# Values that exceed a fence only by floating-point error are not outliers.
_TOLERANCE = 1e-9


def _iqr_fences(factor: float) -> dict[str, Column]:
    margin = factor * (col("q3") - col("q1"))
    return {"low_fence": col("q1") - margin, "high_fence": col("q3") + margin}


def find_iqr_outliers(
    readings: DataFrame, metrics: Sequence[str] = MEASURES, factor: float = FENCE_FACTOR
) -> DataFrame:
    """Return one row per reading and metric whose value is outside the metric's exact IQR fences."""
    values = readings.unpivot([], list(metrics), "metric", "value")
    quartiles = exact_quantiles(values, ["metric"], "value", QUARTILES)
    fences_df = quartiles.withColumns(_iqr_fences(factor)).select(
        "metric", struct("low_fence", "high_fence")
    )
    fences = dict.fromkeys(metrics, (-math.inf, math.inf)) | dict(fences_df.collect())

    def build_outlier_struct(metric: str, low: float, high: float) -> Column:
        value = col(metric)
        fields = {
            "metric": lit(metric),
            "metric_value": value,
            "low_fence": lit(low),
            "high_fence": lit(high),
        }
        is_outlier = (low - value > _TOLERANCE) | (value - high > _TOLERANCE)
        return when(
            is_outlier, struct(*(column.alias(name) for name, column in fields.items()))
        )

    # Inlining the fences as literals drops the many readings without outliers during the scan.
    outlier_structs = [
        build_outlier_struct(metric, *bounds) for metric, bounds in fences.items()
    ]
    return (
        readings.filter(coalesce(*outlier_structs).isNotNull())
        .select(
            "reading_id", "sensor_id", "reading_ts", inline(array(*outlier_structs))
        )
        .filter(isnotnull("metric"))
    )


def compute_approximate_fences(
    readings: DataFrame,
    regions: DataFrame,
    factor: float = FENCE_FACTOR,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute IQR fences per region, crop and monitored measure in one pass, using mergeable quantile sketches."""
    probabilities = list(QUARTILES.values())
    accuracy = round(1 / rank_error)
    group_stats = (
        readings.filter(isnotnull("crop_type"))
        .groupBy("region_id", "crop_type")
        .agg(
            *(count(name).alias(f"{name}_count") for name in MONITORED_MEASURES),
            *(
                percentile_approx(name, probabilities, accuracy).alias(name)
                for name in MONITORED_MEASURES
            ),
        )
    )
    metric_structs = (
        struct(
            lit(name).alias("metric"),
            col(f"{name}_count").alias("value_count"),
            *(
                col(name)[index].alias(quartile)
                for index, quartile in enumerate(QUARTILES)
            ),
        )
        for name in MONITORED_MEASURES
    )
    return (
        with_region_name(group_stats, regions)
        .select("region_name", "crop_type", inline(array(*metric_structs)))
        .filter(col("value_count") > 0)
        .withColumns(_iqr_fences(factor))
    )


def compute_iterative_fences(
    messages: DataFrame, regions: DataFrame, factor: float = FENCE_FACTOR
) -> DataFrame:
    """Compute IQR fences per region and monitored measure, removing outliers iteratively until none remain.

    The remaining values always form a contiguous range in sort order, so they are ranked only once.
    Each iteration narrows that range, which starts at offset ``skipped`` and has length ``kept_values``.
    """
    group_keys = ["region_name", "metric"]
    values = (
        filter_known_regions(messages, regions, by="region_name")
        .unpivot("region_name", list(MONITORED_MEASURES), "metric", "value")
        .filter(is_finite(col("value")))
    )
    ranked = materialize(rank_values(values, group_keys, "value"), "ranked-values")
    zero = lit(0).cast("bigint")
    ranges = ranked.groupBy(*group_keys).agg(
        zero.alias("skipped"),
        F.max("value_count").alias("kept_values"),
        zero.alias("rounds"),
    )
    trim = _make_trim_step(ranked, group_keys, ranges.columns, factor)
    iterations = [trim(ranges)]
    while not (unconverged := iterations[-1].filter("shrank")).isEmpty():
        iterations.append(trim(unconverged.select(*ranges.columns)))
    converged = union_all(iterations).filter(~col("shrank"))
    return converged.select(
        *group_keys,
        "rounds",
        "kept_values",
        "removed_values",
        "low_fence",
        "high_fence",
    )


def _make_trim_step(
    ranked: DataFrame, group_keys: list[str], state_cols: list[str], factor: float
) -> Callable[[DataFrame], DataFrame]:
    """Build the iteration step, which computes each rank range's fences and trims outliers from both ends."""
    offset = col("skipped")
    kept_count = col("kept_values")
    in_range = col("first_rank").between(offset, offset + kept_count - 1)
    quartile_exprs = [
        quantile(probability, offset, kept_count).alias(name)
        for name, probability in QUARTILES.items()
    ]
    fences = _iqr_fences(factor)
    excess = {
        "too_low": col("low_fence") - col("value"),
        "too_high": col("value") - col("high_fence"),
    }
    counts = [
        F.sum((delta > _TOLERANCE).cast("int") * col("copies")).alias(name)
        for name, delta in excess.items()
    ]
    removed_count = col("too_low") + col("too_high")
    state_updates = {
        "skipped": offset + col("too_low"),
        "kept_values": kept_count - removed_count,
        "removed_values": col("value_count") - kept_count + removed_count,
        "rounds": col("rounds") + (removed_count > 0).cast("int"),
        "shrank": removed_count > 0,
    }

    def trim(ranges: DataFrame) -> DataFrame:
        quartiles = (
            join_lookup(ranked, ranges, group_keys, where=in_range)
            .groupBy(*state_cols)
            .agg(*quartile_exprs)
        )
        outlier_counts = (
            join_lookup(
                ranked, quartiles.withColumns(fences), group_keys, where=in_range
            )
            .groupBy(*state_cols, *fences, "value_count")
            .agg(*counts)
        )
        return materialize(outlier_counts.withColumns(state_updates), "fences")

    return trim


def compare_severity_rules(readings: DataFrame) -> DataFrame:
    """Count readings and farms for each combination of anomaly flag, log severity and dashboard severity."""
    return readings.groupBy(
        (col("anomaly_flag") == 1).alias("flagged"),
        LOG_SEVERITY.grade().alias("view_severity"),
        DASHBOARD_SEVERITY.grade().alias("dashboard_severity"),
    ).agg(count("*").alias("readings"), countDistinct("farm_id").alias("farms"))
