"""Tests for the region filter, dashboard refresh, data quality checks and approximate reports."""

import logging
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, date_from_unix_date, floor, lit

from tests.helpers import at, create_df, collect_sorted_rows, write_dataset
from tilth import files
from tilth.dataset import Dataset
from tilth.jobs import verification
from tilth.jobs.dashboard import refresh_dashboard
from tilth.jobs.setup import register_temp_views
from tilth.plans import farms, sensors
from tilth.queries import dashboard

PANELS = (
    "kpi_strip",
    "zone_health",
    "sensor_trend",
    "yield_by_crop_region",
    "moisture_grid",
    "alert_feed",
    "npk_vs_optimal",
    "zone_sensor_summary",
)


def test_region_filter_applies_after_selecting_latest_reading(spark, tmp_path):
    cross_region_readings = [
        dict(
            reading_id=n,
            farm_id="F",
            sensor_id="S",
            region_id=n,
            reading_ts=at(f"2025-05-0{n}"),
            temperature_c=n,
        )
        for n in (1, 2)
    ]
    data_dir = write_dataset(
        tmp_path,
        sensor_readings=cross_region_readings,
        farm_registry=[dict(farm_id="F")],
    )
    assert dashboard.moisture_grid(spark, data_dir, "North").isEmpty()
    assert collect_sorted_rows(
        dashboard.kpi_strip(spark, data_dir, "North"), "avg_temp", "anomaly_count"
    ) == [(None, 0)]
    with pytest.raises(ValueError, match="no region"):
        dashboard.kpi_strip(spark, data_dir, "north")


def test_not_null_violations_are_logged(spark, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        verification.audit_keys(
            Dataset(spark, write_dataset(tmp_path, harvests=[dict(yield_id=1)]))
        )
    assert caplog.messages == [
        "harvests.created_at is declared not null but is null in 1 rows"
    ]


def test_previews_sort_regions_and_limit_other_tables_to_ten_rows(sample):
    regions, *other_previews = (
        df.collect() for df in verification.build_previews(sample).values()
    )
    assert [row.region_id for row in regions] == sorted(
        row.region_id for row in sample.regions.collect()
    )
    assert [len(rows) for rows in other_previews] == [10, 10]


def test_anomaly_episode_spans_data_gaps_and_ends_at_first_normal_reading(spark):
    flags = {
        0: 1,
        1: 1,
        20: 1,
        40: 1,
        60: 0,
        80: 1,
        80.1: 0,
        80.2: 1,
        80.3: 0,
        80.4: 0,
        80.5: 1,
        100: 1,
    }
    start = at("2025-01-03")
    schema = "sensor_id string, reading_ts timestamp, anomaly_flag int, soil_moisture_pct double, temperature_c double"
    readings = create_df(
        spark,
        schema,
        [
            ("S", start + timedelta(days), flag, days, days)
            for days, flag in flags.items()
        ],
    )
    episodes = sensors.find_anomaly_episodes(readings)
    assert collect_sorted_rows(episodes, "min_moisture", "max_temp", "moments") == [
        (0, 40, 4),
        (80, 80, 1),
        (80.2, 80.2, 1),
        (80.5, 100, 2),
    ]


def test_active_farm_estimates_are_within_five_percent_and_ignore_duplicates(
    spark, regions
):
    farms_per_day, new_farms_per_day = 100_000, 10_000
    day = floor(col("id") / farms_per_day).cast("int")
    readings = spark.range(9 * farms_per_day).select(
        lit(1).alias("region_id"),
        date_from_unix_date(day).alias("reading_date"),
        (col("id") % farms_per_day + day * new_farms_per_day)
        .cast("string")
        .alias("farm_id"),
    )

    estimates = collect_sorted_rows(
        farms.active_farms(readings, regions).drop("readings")
    )

    for day_index, (_, _, daily, weekly) in enumerate(estimates):
        assert daily == pytest.approx(farms_per_day, rel=0.05)
        assert weekly == pytest.approx(
            farms_per_day + min(day_index, 6) * new_farms_per_day, rel=0.05
        )
    duplicated_df = readings.union(readings).repartition(3)
    assert (
        collect_sorted_rows(farms.active_farms(duplicated_df, regions).drop("readings"))
        == estimates
    )
