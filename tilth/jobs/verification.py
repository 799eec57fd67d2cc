"""Post-load data quality checks."""

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tilth.operators.columns import union_all
from tilth.plans import audits, views
from tilth.scratch import materialize
from tilth.session import run_concurrently, create_small_dataframe
from tilth.warehouse.star import MissingTableError, StarSchema, StarTable

log = logging.getLogger(__name__)

_READ_ERRORS = (MissingTableError, PySparkException, Py4JJavaError)


def verify(star: StarSchema, expected_crops: DataFrame | None = None) -> DataFrame:
    """Run the data quality checks and return one row per check with its observed count and pass/fail status.

    All checks run regardless of failures. A check that cannot read its tables is logged and fails with a null count.
    ``expected_crops`` lists the ``crop_type`` values that every region should have a profile
    for. It defaults to the crops that have a profile in any region.
    """
    nonzero_checks = {
        "region_rows": lambda: _row_count(star.regions),
        "farm_rows": lambda: _row_count(star.farms),
        "reading_rows": lambda: _row_count(star.readings),
        "yield_rows": lambda: _row_count(star.harvests),
        "crop_profiles": lambda: _row_count(star.crops),
    }
    zero_checks = {
        "orphan_readings": lambda: audits.orphan_readings(
            star.readings, star.farms
        ).agg(zeroifnull(F.sum("orphan_readings"))),
        "regions_without_farms": lambda: _row_count(
            audits.regions_without_farms(star.regions, star.farms)
        ),
        "missing_crop_profiles": lambda: audits.count_missing_profiles(
            star.crops, star.regions, expected_crops
        ).agg(zeroifnull(F.sum("missing_regions"))),
    }
    checks: dict[str, Callable[[], DataFrame]] = nonzero_checks | zero_checks

    def run_check(name: str) -> DataFrame:
        try:
            observed_df = materialize(checks[name]().toDF("observed"), "check")
        except _READ_ERRORS:
            log.exception("the check %s could not be run", name)
            observed_df = create_small_dataframe(
                star.spark, [(None,)], "observed bigint"
            )
        passed = (col("observed") > 0).eqNullSafe(name in nonzero_checks)
        return observed_df.select(
            lit(name).alias("check_name"), "observed", passed.alias("passed")
        )

    return union_all(run_concurrently(star.spark, run_check, checks))


def build_previews(star: StarSchema) -> dict[str, DataFrame]:
    """Return previews for manual review: all regions, a few farms and a few of the latest readings."""
    latest_df = views.latest_readings(star.readings, star.farms, star.regions)
    return {
        "regions": star.regions.orderBy("region_id"),
        "farms": star.farms.limit(audits.PREVIEW_ROWS),
        "latest readings": latest_df.limit(audits.PREVIEW_ROWS),
    }


def log_previews(star: StarSchema) -> None:
    """Write the previews to the log."""
    try:
        for title, df in build_previews(star).items():
            log.info("%s:\n%s", title, df.toPandas().to_string(index=False))
    except _READ_ERRORS:
        log.exception("the previews could not be shown")


def audit_keys(star: StarSchema) -> DataFrame:
    """Return the violation count for each declared key, and log any NOT NULL violations."""
    for row in (
        audits.count_not_null_violations(star).where(col("violations") > 0).collect()
    ):
        log.warning("%s.%s is declared not null but is null in %d rows", *row)
    return audits.count_key_violations(star)


def inventory(star: StarSchema) -> DataFrame:
    """Return each stored table's row count and next id. Raise ``MissingTableError`` if one is missing or unreadable."""

    def summarize_table(table: StarTable) -> DataFrame:
        name = star.stored_names[table]
        id_column = table.layout.id_column
        next_id = (
            zeroifnull(F.max(id_column)) + 1 if id_column else lit(None).cast("bigint")
        )
        agg_exprs = [
            lit(name).alias("table_name"),
            count("*").alias("total_rows"),
            next_id.alias("next_id"),
        ]
        try:
            return materialize(star.read(table).agg(*agg_exprs), "inventory")
        except _READ_ERRORS as error:
            raise MissingTableError(
                f"the table {name} is missing or cannot be read"
            ) from error

    return union_all(run_concurrently(star.spark, summarize_table, star.stored_names))


def _row_count(df: DataFrame) -> DataFrame:
    return df.agg(count("*"))
