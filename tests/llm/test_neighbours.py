import math

import numpy as np
import pytest

from tests.helpers import create_df
from tests.llm.corpora import with_clashing_columns
from tilth.llm.neighbours import LSHForest, ForestSearchConfig, nearest_neighbours
from tilth.llm.queries import embedding_neighbours, read_table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall(neighbours: list, vectors: np.ndarray) -> float:
    """Verify each score and return the fraction of ``neighbours`` in the exact top 10. Ids index into ``vectors``."""
    hits = 0
    for row in neighbours:
        distances = np.linalg.norm(vectors - vectors[row.query_id], axis=1)
        assert (
            row.score == pytest.approx(distances[row.vec_id], rel=1e-12)
            and row.vec_id != row.query_id
        )
        hits += distances[row.vec_id] <= np.sort(distances)[10]
    return hits / len(neighbours)


def test_recall_on_sample_embeddings(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    vectors = np.array(
        [
            row.embedding
            for row in read_table(spark, sf_dir, "embeddings")
            .orderBy("vec_id")
            .collect()
        ]
    )
    neighbours = embedding_neighbours(spark, sf_dir).collect()
    assert (
        len(neighbours) == 10 * len(vectors[::100])
        and recall(neighbours, vectors) >= 0.9
    )


def test_recall_across_shards_and_blocks_with_varying_vector_norms(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(3_000, 16)) + 1) * rng.uniform(0.1, 10, (3_000, 1))
    vectors_df = create_df(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    config = ForestSearchConfig(shard_vectors=1_000, block_queries=60)
    neighbours = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), config
    ).collect()
    assert len(neighbours) == 1_500 and recall(neighbours, vectors) >= 0.9


def test_finds_clustered_vectors_with_few_candidates():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(200, 32)), 20, axis=0) + rng.normal(
        0, 0.1, (4_000, 32)
    )
    forest = LSHForest(np.arange(4_000), vectors, ForestSearchConfig())
    ids, _, n_candidates = forest.nearest(0, vectors[0], forest.hash(vectors[:1])[0])
    assert len(ids) == 10 and ids.max() < 20 and n_candidates < 100


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (5, [0.0, 1.0]),
        (3, [0.0, -1.0]),
        (9, [1.0, 0.0]),
        (9, [4.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_clashing_columns(create_df(spark, VECTOR_SCHEMA, rows))
    neighbours = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    ).collect()
    assert sorted(map(tuple, neighbours)) == [
        (0, 1, 9, 0.0),
        (0, 2, 3, math.sqrt(2)),
        (0, 3, 5, math.sqrt(2)),
    ]


def test_empty_table_has_no_neighbours(spark):
    assert nearest_neighbours(
        create_df(spark, VECTOR_SCHEMA, []),
        create_df(spark, VECTOR_SCHEMA, [(0, [1.0])]),
    ).isEmpty()
