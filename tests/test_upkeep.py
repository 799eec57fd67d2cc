"""Tests for retention, compaction, merges, repairs, summaries and exports."""

import gzip
from datetime import date

import pytest

from tests.helpers import at, executed_plan, collect_sorted_rows, write_dataset
from tilth.functions.temporal import utc_date, format_utc
from tilth.jobs import repairs
from tilth.queries.upkeep import export_readings_json, merge_late_readings


def test_merge_with_few_updates_labels_actions_without_shuffling_table(spark, tmp_path):
    timestamp = at("2025-05-01T10:00")
    readings = [dict(reading_id=1, sensor_id="S0", reading_ts=timestamp)]
    messages = [
        dict(msg_id=n, sensor_id=f"S{n}", reading_ts=timestamp, received_at=timestamp)
        for n in range(20_000)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")

    merged_df = merge_late_readings(
        session, write_dataset(tmp_path, sensor_readings=readings, sensor_feed=messages)
    )

    assert "Exchange hashpartitioning" not in executed_plan(merged_df)
    assert collect_sorted_rows(merged_df.groupBy("merge_action").count()) == [
        ("inserted", 19_999),
        ("updated", 1),
    ]
