"""Machine learning models, trained on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from tilth.dataset import Dataset, open_star
from tilth.models import (
    crop_recommendation,
    farm_clusters,
    yield_prediction,
    yield_sequence,
)
from tilth.scratch import new_scratch_path


def crop_recommendation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier on soil and climate features and recommend a crop for every sample."""
    samples = Dataset(spark, folder).crop_file
    return crop_recommendation.train(
        samples, new_scratch_path(spark, "model")
    ).predictions


def yield_prediction_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a yield model on earlier seasons and score every harvest, including the latest season."""
    star = open_star(spark, folder)
    return yield_prediction.train(
        star.harvests, star.farms, new_scratch_path(spark, "model")
    ).predictions


def farm_condition_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group farms into four clusters by soil moisture, pH and vegetation index."""
    return farm_clusters.cluster_farms(open_star(spark, folder).readings).predictions


def yield_sequence_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each season's yield after every week of readings, using a recurrent neural network."""
    star = open_star(spark, folder)
    return yield_sequence.train(
        star.readings, star.harvests, new_scratch_path(spark, "model")
    ).predictions
