"""Forecast yield in-season from a farm's time series of readings, using a recurrent network.

Spark aggregates each season's readings into weekly time steps. At each step, the network predicts
the final yield's relative deviation from the crop mean. Training is data-parallel: each shard of
seasons trains a copy of the current weights, and Spark averages the results.
"""

import json
import math
from datetime import date

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    pandas_udf,
    pmod,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tilth import files
from tilth.functions.agronomy import INSTRUMENT_RANGES
from tilth.functions.means import pooled_mean
from tilth.functions.numeric import clamp, is_finite
from tilth.functions.text import normalize_crop_name
from tilth.models import gru
from tilth.models.training import (
    SEED,
    TrainingResult,
    save_report,
    model_path,
    new_model_path,
)
from tilth.models.yield_prediction import MeanYields
from tilth.plans.farms import aggregate_farm_days
from tilth.plans.yields import join_season_days
from tilth.scratch import materialize

# Pickle the GRU module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(gru)

# One farm in five is held out for evaluation, along with all its seasons.
HOLDOUT_MODULUS = 5
SEASONS_PER_SHARD = 2048

_SEASON_KEY = ["farm_id", "crop_type", "sowing_date", "harvest_date"]

# Input measurements and the ranges used to scale them to [-1, 1].
_INPUT_RANGES = {**INSTRUMENT_RANGES, "sunlight_hours": (0.0, 14.0)}

# Features per step: each measurement and its missing indicator, the anomaly rate, season progress and a bias term.
_INPUT_SIZE = 2 * len(_INPUT_RANGES) + 3


def train(
    readings: DataFrame,
    harvests: DataFrame,
    folder: str,
    num_rounds: int = 4,
    num_updates: int = 60,
) -> TrainingResult:
    """Train on completed seasons of farms outside the holdout set, save the model and forecast all seasons.

    The report compares the model's holdout MAE with a crop-mean baseline for each week of the season.
    """
    seasons = _build_seasons(harvests)
    means = MeanYields.of(seasons.where(col("split") == "train"), ["crop_type"])
    sequences = materialize(_build_sequences(readings, seasons, means), "sequences")
    train_df = sequences.where(col("split") == "train").select(
        xxhash64(*_SEASON_KEY).alias("season"),
        col("weeks.inputs"),
        (try_divide("yield_kg_per_ha", "baseline_yield") - 1).alias("target"),
    )
    weights = _fit(train_df.where(is_finite(col("target"))), num_rounds, num_updates)
    forecasts = materialize(_forecast(sequences, weights), "forecasts")
    with new_model_path(readings.sparkSession, folder) as path:
        files.create_text_atomic(
            readings.sparkSession, path, json.dumps(weights.tolist())
        )
        means.save(path)
        return TrainingResult(
            forecasts, save_report(path, _evaluate_errors_by_week(forecasts))
        )


def forecast(readings: DataFrame, harvests: DataFrame, folder: str) -> DataFrame:
    """Return one forecast per season and week with readings, using the model saved in ``folder``.

    An in-progress season is a row of ``harvests`` with a sowing date but no yield yet. Its forecasts
    are independent of the other seasons in the input.
    """
    spark = readings.sparkSession
    path = model_path(spark, folder)
    weights = np.array(json.loads(files.read_text(spark, path)))
    return _forecast(
        _build_sequences(
            readings, _build_seasons(harvests), MeanYields.load(spark, path)
        ),
        weights,
    )


def _build_seasons(harvests: DataFrame) -> DataFrame:
    split = (
        when(isnull("yield_kg_per_ha"), "open")
        .when(pmod(xxhash64("farm_id"), HOLDOUT_MODULUS) == 0, "test")
        .otherwise("train")
    )
    seasons = (
        harvests.dropna(subset=["farm_id", "sowing_date"])
        .withColumn("crop_type", normalize_crop_name(col("crop_type")))
        .groupBy(*_SEASON_KEY)
        .agg(avg("yield_kg_per_ha").alias("yield_kg_per_ha"))
        .withColumn("split", split)
    )
    return materialize(seasons, "seasons")


def _build_sequences(
    readings: DataFrame, seasons: DataFrame, means: MeanYields
) -> DataFrame:
    """Return one row per season with readings, with ``weeks`` sorted. A null harvest date is treated as open-ended."""
    seasons = means.looked_up(seasons, baseline_yield="crop_type")
    daily_df = aggregate_farm_days(readings, {name: name for name in _INPUT_RANGES})
    end_date = coalesce("harvest_date", lit(date.max))
    measurements = {
        name: when(is_finite(pooled_mean(name)), pooled_mean(name))
        for name in _INPUT_RANGES
    }
    scaled = (
        zeroifnull(
            (2 * clamp(measurements[name], low, high) - low - high) / (high - low)
        )
        for name, (low, high) in _INPUT_RANGES.items()
    )
    missing_flags = (value.isNull().cast("double") for value in measurements.values())
    anomaly_rate = F.sum("anomaly_count") / F.sum("readings")
    inputs = array(
        *scaled, *missing_flags, anomaly_rate, col("season_week") / 26, lit(1.0)
    )
    weekly_df = (
        join_season_days(seasons, daily_df, "inner", end_date)
        .withColumn(
            "season_week", floor(datediff("reading_date", "sowing_date") / 7) + 1
        )
        .groupBy(*seasons.columns, "season_week")
        .agg(F.max("reading_date").alias("as_of"), inputs.alias("inputs"))
    )
    sorted_weeks = sort_array(collect_list(struct("season_week", "as_of", "inputs")))
    return weekly_df.groupBy(*seasons.columns).agg(sorted_weeks.alias("weeks"))


def _fit(train_df: DataFrame, num_rounds: int, num_updates: int) -> np.ndarray:
    weights = gru.init_weights(_INPUT_SIZE, SEED)
    num_shards = math.ceil(train_df.count() / SEASONS_PER_SHARD)
    if not num_shards:
        return np.zeros_like(weights)
    sharded_df = train_df.withColumn("shard", pmod("season", num_shards))
    for round_index in range(num_rounds):
        weights = _train_and_average(
            sharded_df, weights, num_updates, SEED + round_index
        )
    return weights


def _train_and_average(
    sharded_df: DataFrame, weights: np.ndarray, num_updates: int, seed: int
) -> np.ndarray:
    def train_shard(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("season")
        padded, mask = gru.pad_sequences(shard["inputs"].tolist())
        updated_weights = gru.train_adam(
            weights, padded, mask, shard["target"].to_numpy(), num_updates, seed
        )
        return pd.DataFrame(
            {"place": np.arange(len(updated_weights)), "weight": updated_weights}
        )

    shard_weights = sharded_df.groupBy("shard").applyInPandas(
        train_shard, "place bigint, weight double"
    )
    return np.array(
        [
            weight
            for _, weight in sorted(
                shard_weights.groupBy("place").avg("weight").collect()
            )
        ]
    )


def _forecast(sequences: DataFrame, weights: np.ndarray) -> DataFrame:
    @pandas_udf("array<double>")
    def predict_deviations(inputs: pd.Series) -> pd.Series:
        padded, mask = gru.pad_sequences(inputs.tolist())
        return pd.Series(
            [
                values[row_mask]
                for values, row_mask in zip(gru.predict(weights, padded).T, mask.T)
            ]
        )

    weekly_df = sequences.withColumn(
        "deviation", predict_deviations("weeks.inputs")
    ).withColumn("step", explode(arrays_zip("weeks", "deviation")))
    return weekly_df.select(
        *_SEASON_KEY,
        "step.weeks.season_week",
        "step.weeks.as_of",
        "split",
        "yield_kg_per_ha",
        "baseline_yield",
        (col("baseline_yield") * greatest(1 + col("step.deviation"), lit(0.0))).alias(
            "forecast_yield"
        ),
    )


def _evaluate_errors_by_week(forecasts: DataFrame) -> DataFrame:
    actual = col("yield_kg_per_ha")
    return (
        forecasts.where(col("split") == "test")
        .groupBy("season_week")
        .agg(
            count("*").alias("test_seasons"),
            avg(F.abs(col("forecast_yield") - actual)).alias("model_mae"),
            avg(F.abs(col("baseline_yield") - actual)).alias("baseline_mae"),
        )
    )
