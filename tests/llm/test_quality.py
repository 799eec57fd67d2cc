import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.helpers import create_df
from tests.llm.corpora import create_corpus, edge_case_rows, generate_text
from tilth.llm.quality import SHARPNESS, KnnConfig, fit_quality, term_vectors
from tilth.llm.queries import (
    is_held_out,
    train_quality_model,
    quality_scores,
    read_table,
)

LABEL_SCHEMA = "doc_id long, quality int"
# Odd IDs get deliberately low-quality text.
ROWS = [
    (
        n,
        (
            generate_text(n, 40 + n).upper().replace(" ", "!! ")
            if n % 2
            else generate_text(n, 40 + n)
        ),
    )
    for n in range(120)
]


def test_held_out_documents_are_classified_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = (
        quality_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    positive_rates = dict(scored_df.groupBy("quality").agg(avg("predicted")).collect())
    assert positive_rates[1] > 0.98 and positive_rates[0] < 0.1


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    labels = create_df(spark, LABEL_SCHEMA, [(n, 1) for n, _ in ROWS]).withColumn(
        "quality", (~is_held_out()).cast("int")
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    model = train_quality_model(spark, str(tmp_path), create_corpus(spark, ROWS))
    assert 0 < len(model.labels) < len(ROWS) and model.labels.all()


def test_score_matches_weighted_knn_vote_including_edge_cases(spark):
    labels = [
        *((n, 1 - n % 2) for n in range(100)),
        (0, 0),
        (None, 1),
        (900, 0),
        (904, 1),
        (905, None),
        (5000, 1),
    ]
    docs = create_corpus(spark, ROWS + edge_case_rows())
    model = fit_quality(
        docs,
        create_df(spark, LABEL_SCHEMA, labels),
        KnnConfig(max_examples=90, dimensions=20, neighbours=60),
    )

    scored_rows = docs.select("text", model.score(spark, col("text"))).collect()

    assert model.examples.shape == (90, 20) and len(scored_rows) == docs.count()
    for text, score in scored_rows:
        vector = term_vectors([(text or "").encode()])[0] @ model.projection
        similarities = model.examples @ vector / np.linalg.norm(vector)
        nearest = np.argsort(-similarities)[:60]
        weights = similarities[nearest].clip(0) ** SHARPNESS
        assert score == pytest.approx(
            np.average(model.labels[nearest], weights=weights), abs=1e-6
        )


def test_score_defaults_to_one_half_without_labels(spark):
    docs = create_corpus(spark, ROWS[:3])
    model = fit_quality(docs, create_df(spark, LABEL_SCHEMA, []))
    assert [
        row[0] for row in docs.select(model.score(spark, col("text"))).collect()
    ] == [0.5] * 3
