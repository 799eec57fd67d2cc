from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.helpers import create_df
from tests.llm.corpora import (
    components_by_brute_force,
    near_duplicate_rows,
    create_corpus,
    mutate_text,
    generate_text,
    shingles,
    row_counts,
)
from tilth.llm.linking import Similarity
from tilth.llm.minhash import MinHash, near_duplicate_components, near_duplicates


def test_lsh_banding_with_verification_matches_brute_force(spark):
    rows = near_duplicate_rows()
    result_df = near_duplicates(
        create_corpus(spark, rows), MinHash(Similarity(cell_tokens=5_000))
    )
    assert row_counts(
        result_df, "doc_id", "n_shingles", "component_id", "n_links"
    ) == components_by_brute_force(rows)


def test_connected_components_match_brute_force(spark):
    rows = near_duplicate_rows()
    result_df = near_duplicate_components(
        create_corpus(spark, rows), MinHash(Similarity(cell_tokens=5_000))
    )
    expected = Counter(row[:3] for row in components_by_brute_force(rows).elements())
    assert row_counts(result_df, "doc_id", "n_shingles", "component_id") == expected


@pytest.mark.parametrize("search", [near_duplicates, near_duplicate_components])
def test_empty_corpus_has_no_duplicates(spark, search):
    assert search(create_corpus(spark, [])).isEmpty()


def test_minhash_estimates_jaccard_similarity_of_full_texts(spark):
    text, minhash = generate_text(1, 3_000), MinHash()
    others = [
        text,
        text.replace(" ", "\n"),
        text[:9_000],
        generate_text(2, 50),
        *(mutate_text(text, 1, n) for n in (30, 100, 400)),
    ]
    pairs_df = create_df(
        spark,
        "one string, other string",
        [*((text, other) for other in others), (None, ""), (None, text)],
    )
    signatures_df = pairs_df.select(
        minhash.fingerprints(col("one"), col("other")).alias("both")
    )
    similarity = minhash.likeness(col("both")[0], col("both")[1])

    estimates = [row[0] for row in signatures_df.select(similarity).collect()]

    exact = [
        len(shingles(text) & shingles(other)) / len(shingles(text) | shingles(other))
        for other in others
    ]
    assert estimates[:-2] == pytest.approx(exact, abs=0.12)
    assert estimates[:2] == [1, 1] and estimates[-2:] == [1, 0]
