"""Recommend crops from soil nutrients and climate, using a random forest trained on the crop samples."""

import math
import sys

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    isnull,
    lower,
    signum,
    trim,
    when,
)

from tilth.functions.numeric import is_finite
from tilth.models.training import (
    SEED,
    TrainingResult,
    save_report,
    model_path,
    new_model_path,
)
from tilth.schemas import CROP_FEATURES

# Every fifth row of the source file is held out to measure accuracy.
HOLDOUT_MODULUS = 5


def train(
    samples: DataFrame, folder: str, num_trees: int = 24, max_depth: int = 9
) -> TrainingResult:
    """Train on the labelled samples outside the holdout set, save the model and score all samples.

    Samples missing any of the seven features are excluded from both training and scoring.
    """
    split = (
        when(isnull("crop_label"), "unlabelled")
        .when(col("src_row") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    features_df = samples.dropna(subset=CROP_FEATURES).select(
        "src_row",
        split.alias("split"),
        lower(trim("crop_label")).alias("actual_crop"),
        *CROP_FEATURES,
    )
    train_df = features_df.filter(col("split") == "train")
    if not (row_count := train_df.count()):
        empty_predictions = train_df.withColumn(
            "predicted_crop", col("actual_crop")
        ).drop(*CROP_FEATURES)
        return TrainingResult(empty_predictions, _evaluate_accuracy(empty_predictions))

    with new_model_path(samples.sparkSession, folder) as path:
        _fit(
            _repartition_deterministically(train_df, row_count), num_trees, max_depth
        ).save(path)
        # Reload the model to drop its training summary, which Spark cannot always serialize for tasks.
        predictions = _score(PipelineModel.load(path), features_df).drop(*CROP_FEATURES)
        return TrainingResult(
            predictions, save_report(path, _evaluate_accuracy(predictions))
        )


def recommend(samples: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted_crop`` using the model saved in ``folder``, dropping samples with missing features."""
    model = PipelineModel.load(model_path(samples.sparkSession, folder))
    return _score(model, samples.dropna(subset=CROP_FEATURES))


def _repartition_deterministically(train_df: DataFrame, row_count: int) -> DataFrame:
    """Partition and sort by the data alone, since bootstrap sampling depends on partitioning and row order.

    Partition count and size both scale with the square root of ``row_count``: 8 partitions for
    20,000 rows, 5,000 for ten billion.
    """
    return train_df.repartition(
        math.ceil(math.sqrt(row_count) / 20), "src_row"
    ).sortWithinPartitions(*train_df.columns)


def _fit(train_df: DataFrame, num_trees: int, max_depth: int) -> PipelineModel:
    label_indexer = StringIndexer(
        inputCol="actual_crop", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=SEED
    )
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_crop",
        labels=label_indexer.labelsArray[0],
    )
    return PipelineModel(
        [
            classifier.fit(_with_features(label_indexer.transform(train_df))),
            label_decoder,
        ]
    )


def _score(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(_with_features(df)).select(*df.columns, "predicted_crop")


def _with_features(df: DataFrame) -> DataFrame:
    # Spark ML estimators reject infinite values, so clamp them to the finite float range.
    values = map(col, CROP_FEATURES)
    clamped = (
        when(is_finite(value), value).otherwise(signum(value) * sys.float_info.max)
        for value in values
    )
    return df.withColumn("features", array_to_vector(array(*clamped)))


def _evaluate_accuracy(predictions: DataFrame) -> DataFrame:
    is_correct = (col("predicted_crop") == col("actual_crop")).cast("int")
    test_df = predictions.filter(col("split") == "test")
    return test_df.agg(count("*").alias("test_rows"), avg(is_correct).alias("accuracy"))
