"""Tests for file handling, quarantine, reruns and failures in the cleaning and load jobs."""

import pytest

from tests.helpers import at, collect_sorted_rows
from tilth.sources.landing import read_lines

NOON = at("2025-07-01T12:00")


def write_raw_files(raw_dir, **contents: str) -> str:
    raw_dir.mkdir()
    for name, text in contents.items():
        (raw_dir / f"{name}.csv").write_bytes(text.encode())
    return str(raw_dir)


def test_read_lines_preserves_order_across_file_splits(spark, tmp_path, many_tasks):
    lines = [f"line {number}" for number in range(3000)]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines_df = read_lines(
        session, write_raw_files(tmp_path / "raw", a="\n".join(lines))
    )
    assert collect_sorted_rows(lines_df, "line_id", "line_text") == list(
        enumerate(lines, start=1)
    )
