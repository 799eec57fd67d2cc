"""Shared training result type and model persistence helpers."""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tilth import files
from tilth.scratch import materialize
from tilth.warehouse.output import Output

log = logging.getLogger(__name__)

SEED = 7


class TrainingResult(NamedTuple):
    """Predictions for every input row, and a small report of evaluation metrics."""

    predictions: DataFrame
    report: DataFrame


@contextmanager
def new_model_path(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a path for a new model, which becomes the current version in ``folder`` if the block succeeds."""
    with Output(spark, folder).replacing() as target:
        yield f"{target}/model"


def save_report(path: str, report: DataFrame) -> DataFrame:
    """Collect a small ``report``, log it and save it as JSON alongside the model at ``path``."""
    report = materialize(report, "report")
    report_json = json.dumps([row.asDict() for row in report.collect()])
    files.create_text_atomic(report.sparkSession, f"{path}-report.json", report_json)
    log.info("the new model's report: %s", report_json)
    return report


def model_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the current model in ``folder``."""
    return f"{Output(spark, folder).current()}/model"
