"""Tests for model performance on held-out data, model persistence and degenerate inputs."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add
from tests.helpers import assert_same_rows, at, create_df, collect_sorted_rows
from tilth.models import (
    crop_recommendation,
    farm_clusters,
    gru,
    yield_prediction,
    yield_sequence,
)
from tilth.queries import models
from tilth.schemas import CROP_FEATURES
from tilth.warehouse.star import HARVESTS

QUERIES = [
    models.crop_recommendation_model,
    models.yield_prediction_model,
    models.farm_condition_clusters,
    models.yield_sequence_forecast,
]


def test_crop_model_is_accurate_and_can_be_reloaded(sample, tmp_path):
    result = crop_recommendation.train(sample.crop_file, str(tmp_path))

    rows = collect_sorted_rows(result.predictions)
    is_correct = [
        actual == predicted for _, split, actual, predicted in rows if split == "test"
    ]
    assert len(rows) == sample.crop_file.dropna(subset=CROP_FEATURES).count()
    assert (
        collect_sorted_rows(result.report)
        == [(len(is_correct), pytest.approx(np.mean(is_correct)))]
        and np.mean(is_correct) >= 0.85
    )
    reloaded_predictions = crop_recommendation.recommend(
        sample.crop_file.drop("crop_label"), str(tmp_path)
    )
    assert collect_sorted_rows(reloaded_predictions, "src_row", "predicted_crop") == [
        (row[0], row[3]) for row in rows
    ]


def test_yield_model_beats_crop_mean_baseline_and_handles_unseen_values(
    spark, sample, tmp_path
):
    result = yield_prediction.train(sample.harvests, sample.farms, str(tmp_path))

    pdf = result.predictions.toPandas()
    train_pdf = pdf[pdf.split == "train"]
    test_pdf = pdf[pdf.split == "test"]
    baseline = test_pdf.crop_type.map(
        train_pdf.groupby("crop_type").yield_kg_per_ha.mean()
    )
    baseline_mae = (
        (baseline.fillna(train_pdf.yield_kg_per_ha.mean()) - test_pdf.yield_kg_per_ha)
        .abs()
        .mean()
    )
    model_mae = (test_pdf.predicted_yield - test_pdf.yield_kg_per_ha).abs().mean()
    assert (
        len(pdf)
        == sample.harvests.dropna(subset=["harvest_date", "yield_kg_per_ha"]).count()
    )
    assert_same_rows(
        collect_sorted_rows(result.report), [(len(test_pdf), model_mae, baseline_mae)]
    )
    assert model_mae <= 0.85 * baseline_mae

    edge_cases = [
        {},
        dict(
            crop_type="Teff", region_id=99, total_days=10**15, ndvi_index=float("inf")
        ),
    ]
    scored_df = yield_prediction.predict(
        create_df(spark, HARVESTS.layout.schema, edge_cases),
        sample.farms,
        str(tmp_path),
    )
    assert [
        0 <= value < 1e6
        for (value,) in collect_sorted_rows(scored_df, "predicted_yield")
    ] == [True, True]


def test_farm_clusters_are_compact_and_converged(sample):
    result = farm_clusters.cluster_farms(sample.readings)

    rows = np.array([row[1:] for row in collect_sorted_rows(result.predictions)])
    points = (rows[:, :3] - rows[:, :3].mean(0)) / rows[:, :3].std(0)
    labels = rows[:, 3].astype(int) - 1
    centroids = np.array([points[labels == label].mean(0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(-1)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.4 * (points**2).sum()
    )
    assert collect_sorted_rows(result.report, "cluster_id", "farms") == list(
        enumerate(np.bincount(labels), start=1)
    )


def test_identical_farms_share_one_cluster(spark):
    schema = (
        "farm_id string, soil_moisture_pct double, soil_ph double, ndvi_index double"
    )
    identical_farms = create_df(
        spark, schema, [(f"F{n}", 20.1, 6.1, 0.1) for n in range(3)]
    )
    assert (
        collect_sorted_rows(
            farm_clusters.cluster_farms(identical_farms).predictions, "cluster_id"
        )
        == [(1,)] * 3
    )


def test_gru_gradient_matches_finite_differences():
    rng = np.random.default_rng(6)
    inputs, mask = gru.pad_sequences(
        [rng.normal(size=(length, 3)) for length in (1, 5, 3)]
    )
    weights = 4 * gru.init_weights(3, seed=6)
    targets = rng.normal(0, 0.3, 3)

    def huber_loss(trial_weights: np.ndarray) -> float:
        error = np.abs(gru.predict(trial_weights, inputs) - targets)[mask]
        clipped_error = np.minimum(error, gru.HUBER_DELTA)
        return np.mean(clipped_error * (error - clipped_error / 2))

    numerical_grad = [
        (huber_loss(weights + step) - huber_loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(
        gru.compute_gradient(weights, inputs, mask, targets), numerical_grad, atol=1e-8
    )


def test_in_season_forecasts_beat_crop_mean_baseline_without_lookahead(
    sample, tmp_path, monkeypatch
):
    monkeypatch.setattr(yield_sequence, "SEASONS_PER_SHARD", 100)
    result = yield_sequence.train(sample.readings, sample.harvests, str(tmp_path))

    weighted_errors = (
        F.sum(col(name) * col("test_seasons")) for name in ("model_mae", "baseline_mae")
    )
    model_error, baseline_error = result.report.agg(*weighted_errors).first()
    assert model_error < 0.9 * baseline_error

    cutoff = date(2025, 5, 20)
    columns = ("farm_id", "sowing_date", "season_week", "forecast_yield")
    is_week_complete = (
        date_add("sowing_date", (7 * col("season_week")).cast("int")) <= cutoff
    )
    readings_before_cutoff = sample.readings.where(col("reading_date") < cutoff)
    forecast_at_cutoff = yield_sequence.forecast(
        readings_before_cutoff, sample.harvests, str(tmp_path)
    )
    expected = collect_sorted_rows(result.predictions.where(is_week_complete), *columns)
    assert expected
    assert_same_rows(
        collect_sorted_rows(forecast_at_cutoff.where(is_week_complete), *columns),
        expected,
    )
