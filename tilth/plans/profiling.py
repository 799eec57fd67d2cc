"""Profiling of source data before it is loaded."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from tilth.functions.agronomy import INSTRUMENT_RANGES
from tilth.functions.temporal import utc_date
from tilth.functions.text import normalize_crop_name
from tilth.operators.columns import union_all
from tilth.operators.quantiles import exact_quantiles
from tilth.sources.weather_replies import SLOTS_PER_REPLY


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type and null count of every column, scanning each table once."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = (
            struct(
                lit(name).alias("column_name"),
                lit(data_type).alias("data_type"),
                count(name).alias("values"),
            )
            for name, data_type in df.dtypes
        )
        return (
            df.agg(
                count("*").alias("total_rows"), array(*column_stats).alias("columns")
            )
            .select(
                lit(table_name).alias("table_name"), inline("columns"), "total_rows"
            )
            .withColumn("null_rows", col("total_rows") - col("values"))
            .drop("values")
        )

    return union_all(profile_table(name, df) for name, df in tables.items())


def describe_numeric(df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of every numeric column."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    numeric_df = df.select(*(col(name).cast("double") for name in numeric_cols))
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            avg(name).alias("mean_value"),
            stddev_samp(name).alias("stddev_value"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in numeric_cols
    )
    probabilities = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
    values = numeric_df.unpivot([], numeric_cols, "column_name", "value")
    return (
        numeric_df.agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
        .join(
            exact_quantiles(values, ["column_name"], "value", probabilities),
            "column_name",
            "left",
        )
        .select(
            "column_name",
            "value_count",
            "mean_value",
            "stddev_value",
            "min_value",
            *probabilities,
            "max_value"
        )
    )


def count_value_frequencies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count occurrences of each value, including null, per table and column. Expects string columns."""
    unpivoted = union_all(
        df.unpivot([], df.columns, "column_name", "cell_value").withColumn(
            "table_name", lit(name)
        )
        for name, df in tables.items()
    )
    return unpivoted.groupBy("table_name", "column_name", "cell_value").agg(
        count("*").alias("occurrences")
    )


def profile_crop_spellings(
    crop_names: Mapping[str, DataFrame], profiled_in: Sequence[str]
) -> DataFrame:
    """List every spelling in the single-column ``crop_names`` tables with its normalized name.

    ``has_profile`` is true if the crop appears, in any spelling, in one of the ``profiled_in`` tables.
    """
    has_profile = bool_or(col("table_name").isin(*profiled_in)).over(
        Window.partitionBy("standard_name")
    )
    return (
        count_value_frequencies(crop_names)
        .filter(isnotnull("cell_value"))
        .select(
            "table_name",
            col("cell_value").alias("raw_name"),
            normalize_crop_name(col("cell_value")).alias("standard_name"),
            "occurrences",
        )
        .withColumn("has_profile", has_profile)
    )


def profile_reply_completeness(parsed_replies: DataFrame) -> DataFrame:
    """Count failed replies, incomplete replies and received slots per region and UTC fetch date."""
    return parsed_replies.groupBy(
        "region_id", utc_date("fetched_at").alias("fetched_on")
    ).agg(
        count("*").alias("replies"),
        count("message").alias("rejected_replies"),
        count_if(col("slot_count") < SLOTS_PER_REPLY).alias("short_replies"),
        zeroifnull(F.sum("slot_count")).alias("slots"),
        (count("*") * SLOTS_PER_REPLY).alias("expected_slots"),
    )


def profile_clamped_values(messages: DataFrame) -> DataFrame:
    """Return the count, min and max of values outside the instrument range, per sensor and measure."""
    out_of_range_values = (
        when(~col(name).between(low, high), col(name)).alias(name)
        for name, (low, high) in INSTRUMENT_RANGES.items()
    )
    return (
        messages.select("sensor_id", *out_of_range_values)
        .unpivot("sensor_id", list(INSTRUMENT_RANGES), "metric", "value")
        .filter(isnotnull("value"))
        .groupBy("sensor_id", "metric")
        .agg(
            count("*").alias("clamped"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )
