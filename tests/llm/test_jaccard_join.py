import random
from collections import Counter
from fractions import Fraction

import duckdb
import numpy as np
import pytest

from tests.llm.corpora import (
    components_by_brute_force,
    near_duplicate_rows,
    create_corpus,
    mutate_text,
    generate_text,
    row_counts,
)
from tilth.llm.jaccard_join import (
    build_trie,
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
    trie_matches,
)
from tilth.llm.linking import Similarity, TokenSet
from tilth.llm.queries import SIMILAR_DOCUMENTS_SQL, similar_documents

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


@pytest.mark.parametrize(
    "similarity", [Similarity(cell_tokens=3_000), Similarity(width=2, threshold=0.5)]
)
def test_components_and_link_counts_match_brute_force(spark, similarity):
    rows = near_duplicate_rows()
    expected = components_by_brute_force(
        rows, round(100 * similarity.threshold), similarity.width
    )
    assert (
        row_counts(jaccard_join(create_corpus(spark, rows), similarity), *COLUMNS)
        == expected
    )


def test_connected_components_match_brute_force(spark):
    # Two clusters that are too dissimilar to link directly, plus one document that bridges them.
    words = generate_text(11, 260).split()
    windows = {start: " ".join(words[start : start + 200]) for start in (0, 17, 34)}
    texts = [f"{windows[start]} end{i}" for start in (0, 34) for i in range(40)] + [
        windows[17]
    ]
    rows = [*near_duplicate_rows(), *enumerate(texts, 1_000)]
    expected = Counter(row[:3] for row in components_by_brute_force(rows).elements())

    assert {
        component for doc_id, _, component in expected if doc_id in range(1_000, 2_000)
    } == {1_000}
    assert (
        row_counts(
            jaccard_components(
                create_corpus(spark, rows), Similarity(cell_tokens=3_000)
            ),
            *COLUMNS[:3],
        )
        == expected
    )


def test_connects_large_cluster_without_comparing_most_pairs(spark, monkeypatch):
    comparisons = spark.sparkContext.accumulator(0)
    cluster_size = 2_000
    text = generate_text(1, 150)

    def counting_trie_matches(threshold, indexed_sets, probe_sets):
        comparisons.add(len(indexed_sets) * len(probe_sets))
        return trie_matches(threshold, indexed_sets, probe_sets)

    monkeypatch.setattr("tilth.llm.jaccard_join.trie_matches", counting_trie_matches)
    docs = create_corpus(
        spark,
        [(doc_id, mutate_text(text, doc_id, 1)) for doc_id in range(cluster_size)],
    )

    assert row_counts(
        jaccard_components(docs, Similarity(cell_tokens=8_000)), "component_id"
    ) == {(0,): cluster_size}
    assert 0 < comparisons.value < 100 * cluster_size


def test_report_matches_reference_sql(spark, data_root):
    sf_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{sf_dir}/documents.parquet'")
        expected = sorted(connection.sql(SIMILAR_DOCUMENTS_SQL).fetchall())
    assert (
        sorted(map(tuple, similar_documents(spark, str(sf_dir)).collect())) == expected
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 100)
    docs = create_corpus(
        spark,
        [
            (None, text),
            (7, text),
            (7, text),
            (9, text + " more"),
            (3, ""),
            (4, None),
            (None, "alone"),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert row_counts(deduped_df, "doc_id", "text") == {
        (7, text): 1,
        (3, ""): 1,
        (4, None): 1,
        (None, "alone"): 1,
    }


def test_sets_with_common_prefix_share_trie_path():
    root = build_trie([[0, 1, 2], [0, 1, 3, 4], [0, 1]], [5, 4, 9], np.ones(5, int))
    assert (root.edge.tolist(), root.ends, root.least_size, root.most_left) == (
        [0, 1],
        [2],
        4,
        2,
    )
    assert sorted(child.edge.tolist() for child in root.children) == [[2], [3, 4]]


@pytest.mark.parametrize("seed", range(20))
def test_pruning_has_no_false_negatives(seed):
    rng = random.Random(seed)
    threshold = Fraction(2, 3)
    weights = [rng.randint(1, 4) for _ in range(9)]
    token_lists = [
        sorted(rng.sample(range(9), rng.randint(1, 9)), reverse=True) for _ in range(40)
    ]
    sizes = [
        sum(weights[token] for token in tokens) + rng.randint(0, 2)
        for tokens in token_lists
    ]
    sets = [
        TokenSet(
            size,
            node,
            1,
            np.array(tokens),
            np.array([weights[token] for token in tokens] + tokens),
        )
        for node, (size, tokens) in enumerate(zip(sizes, token_lists, strict=True))
    ]

    def is_similar(a: int, b: int) -> bool:
        overlap = sum(
            weights[token] for token in set(token_lists[a]) & set(token_lists[b])
        )
        return overlap >= threshold * (sizes[a] + sizes[b] - overlap)

    actual = {
        (indexed, probe)
        for indexed, probes in trie_matches(threshold, sets[:25], sets)
        for probe in probes
    }
    assert actual == {(a, b) for a in range(25) for b in range(40) if is_similar(a, b)}
