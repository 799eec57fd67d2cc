"""Predict a season's yield from its crop, region, length, vegetation index and farm practices.

These effects are multiplicative rather than additive, so the model is a Poisson regression with a
log link. It can train on zero-yield harvests and never predicts a negative yield. Crops, regions and
practices are target-encoded by historical mean yield, so there is no limit on their cardinality.
"""

import sys
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    nanvl,
    struct,
    when,
    year,
    zeroifnull,
)

from tilth.functions.numeric import is_finite
from tilth.functions.text import normalize_crop_name
from tilth.models.training import (
    TrainingResult,
    save_report,
    model_path,
    new_model_path,
)
from tilth.operators.joins import join_lookup, join_skewed
from tilth.operators.selection import last_per_key
from tilth.plans.dimensions import PRACTICES
from tilth.scratch import materialize

_CATEGORICAL_FEATURES = [f"x_{name}" for name in ("crop_type", "region_id", *PRACTICES)]

# Maps each numeric feature to a scale well above its typical value. The softsign transform x / (|x| + scale)
# keeps values distinct while bounding the influence of data entry errors.
_NUMERIC_FEATURES = {"ndvi_index": 2.0, "total_days": 500.0}


@dataclass(frozen=True)
class MeanYields:
    """Lookup table of the mean finite yield per categorical value, as ``(trait, value, mean)`` rows.

    ``trait`` is the name of the categorical column. The row with a null ``trait`` holds the global mean.
    """

    table: DataFrame

    @classmethod
    def of(cls, harvests: DataFrame, category_cols: list[str]) -> "MeanYields":
        category_keys = (
            struct(lit(name).alias("trait"), col(name).alias("value"))
            for name in category_cols
        )
        global_key = lit(None).cast("struct<trait: string, value: string>")
        valid_df = harvests.filter(is_finite(col("yield_kg_per_ha")))
        grouped = valid_df.select(
            "yield_kg_per_ha", inline(array(*category_keys, global_key))
        ).groupBy("trait", "value")
        return cls(
            materialize(
                grouped.agg(avg("yield_kg_per_ha").alias("mean")), "mean-yields"
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MeanYields":
        return cls(spark.read.parquet(f"{path}-means"))

    def save(self, path: str) -> None:
        """Save the means alongside the model at ``path``."""
        self.table.write.parquet(f"{path}-means")

    def overall(self) -> Column:
        global_row = self.table.filter(isnull("trait")).first()
        return lit(global_row and global_row["mean"]).cast("double")

    def looked_up(self, df: DataFrame, **category_cols: str) -> DataFrame:
        """Add a mean yield column for each ``output_col=category_col``. Null or unseen values get the global mean."""
        global_mean = self.overall()
        for output_col, category_col in category_cols.items():
            means = self.table.filter(col("trait") == category_col).select(
                col("value").alias(category_col), "mean"
            )
            df = (
                join_skewed(df, means, [category_col], "left")
                .withColumn(output_col, coalesce("mean", global_mean))
                .drop("mean")
            )
        return df


def train(harvests: DataFrame, farms: DataFrame, folder: str) -> TrainingResult:
    """Train with the latest year held out, save the model and score every harvest with a date and a yield."""
    labelled_df = harvests.dropna(subset=["harvest_date", "yield_kg_per_ha"])
    latest_year = labelled_df.agg(F.max(year("harvest_date"))).first()[0]
    split = when(year("harvest_date") == latest_year, "test").otherwise("train")
    features_df = materialize(
        _with_features(labelled_df.withColumn("split", split), farms), "harvest-inputs"
    )
    train_df = features_df.filter(
        (col("split") == "train") & is_finite(col("yield_kg_per_ha"))
    )
    output_cols = [
        "yield_id",
        "farm_id",
        "crop_type",
        "harvest_date",
        "split",
        "yield_kg_per_ha",
        "predicted_yield",
    ]
    means = MeanYields.of(train_df, ["crop_type", *_CATEGORICAL_FEATURES])

    if train_df.isEmpty():
        predictions = features_df.withColumn(
            "predicted_yield", lit(None).cast("double")
        ).select(*output_cols)
        return TrainingResult(predictions, _evaluate_errors(predictions, means))
    label = greatest("yield_kg_per_ha", lit(0.0)) / col("x_scale")
    model = _build_pipeline().fit(
        materialize(
            _target_encode(train_df, means).withColumn("label", label), "examples"
        )
    )
    predictions = _score(model, means, features_df).select(*output_cols)
    with new_model_path(harvests.sparkSession, folder) as path:
        model.save(path)
        means.save(path)
        return TrainingResult(
            predictions, save_report(path, _evaluate_errors(predictions, means))
        )


def predict(harvests: DataFrame, farms: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted_yield`` to every harvest using the model saved in ``folder``."""
    path = model_path(harvests.sparkSession, folder)
    model = PipelineModel.load(path)
    means = MeanYields.load(harvests.sparkSession, path)
    return _score(model, means, _with_features(harvests, farms)).select(
        *harvests.columns, "predicted_yield"
    )


def _with_features(harvests: DataFrame, farms: DataFrame) -> DataFrame:
    """Add the non-null ``x_`` feature columns, including indicators for missing or non-finite values."""
    farm_records = farms.select("farm_id", "created_at", *PRACTICES)
    practices = last_per_key(
        farm_records, ["farm_id"], ["created_at", *PRACTICES]
    ).drop("created_at")
    category_cols = {name: col(name) for name in ("region_id", *PRACTICES)}
    category_cols["crop_type"] = normalize_crop_name(col("crop_type"))
    features = {
        f"x_{name}": concat_ws("=", lit(name), value)
        for name, value in category_cols.items()
    }
    for name, scale in _NUMERIC_FEATURES.items():
        finite_value = when(
            is_finite(col(name).cast("double")), col(name).cast("double")
        )
        features[f"x_{name}"] = zeroifnull(finite_value / (F.abs(finite_value) + scale))
        features[f"x_no_{name}"] = finite_value.isNull().cast("double")
    return join_lookup(harvests, practices, ["farm_id"], "left").withColumns(features)


def _target_encode(df: DataFrame, means: MeanYields) -> DataFrame:
    """Encode each category as the log ratio of its mean yield to ``x_scale``, which approximates the global mean."""

    def make_positive(mean: Column) -> Column:
        return least(greatest(mean, lit(0.0)) + 1, lit(sys.float_info.max))

    df = means.looked_up(df, **{f"{name}_mean": name for name in _CATEGORICAL_FEATURES})
    df = df.withColumn("x_scale", make_positive(means.overall()))
    return df.withColumns(
        {
            name: log(make_positive(col(f"{name}_mean"))) - log("x_scale")
            for name in _CATEGORICAL_FEATURES
        }
    )


def _build_pipeline() -> Pipeline:
    numeric_cols = [
        f"{prefix}{name}" for name in _NUMERIC_FEATURES for prefix in ("x_", "x_no_")
    ]
    regression = GeneralizedLinearRegression(
        family="poisson", link="log", regParam=1e-6, tol=1e-3
    )
    return Pipeline(
        stages=[
            VectorAssembler(
                inputCols=[*_CATEGORICAL_FEATURES, *numeric_cols], outputCol="features"
            ),
            regression,
        ]
    )


def _score(model: PipelineModel, means: MeanYields, df: DataFrame) -> DataFrame:
    predicted = least(
        nanvl("prediction", lit(1.0)) * col("x_scale"), lit(sys.float_info.max)
    )
    return model.transform(_target_encode(df, means)).withColumn(
        "predicted_yield", predicted
    )


def _evaluate_errors(predictions: DataFrame, means: MeanYields) -> DataFrame:
    test_df = means.looked_up(
        predictions.filter(col("split") == "test"), baseline_yield="crop_type"
    )
    actual = col("yield_kg_per_ha")
    return test_df.agg(
        count("*").alias("test_rows"),
        avg(F.abs(col("predicted_yield") - actual)).alias("model_mae"),
        avg(F.abs(col("baseline_yield") - actual)).alias("baseline_mae"),
    )
