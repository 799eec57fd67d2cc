from collections import Counter
from statistics import pvariance

import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import create_df
from tests.llm.corpora import create_corpus, edge_case_rows, row_counts
from tilth.llm.mixing import (
    MixConfig,
    permute_index,
    plan_mix,
    shard_counts,
    weights_by_name,
    round_robin_weights,
)

MIX_CONFIG = MixConfig(
    round_robin_weights((5, 2, 1)), budget=1.5, block_words=64, shard_blocks=50
)
SOURCES = ["a", "B", "c", "d", "é", None]
ROWS = [
    *(
        (
            n,
            "\n".join(f"d{n}w{word}" for word in range(n * 7 % 190)),
            SOURCES[n * n % 11 % 6],
        )
        for n in range(300)
    ),
    *edge_case_rows(),
]


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(create_corpus(spark, ROWS), MIX_CONFIG)


def test_sources_meet_targets_and_documents_are_sampled_at_most_twice(mix):
    usage = mix.usage().collect()
    sizes = Counter()
    sampled_words = Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = reference_targets(sizes)

    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (n, len((t or "").split())) for n, t, _ in ROWS
    )
    assert all(
        row.source_size == sizes[row.source] and 0 <= row.taken <= 2 * row.size
        for row in usage
    )
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_block_and_document_words_match_plan(mix):
    blocks = mix.blocks().collect()
    docs = mix.documents()
    word_counts = Counter(word for block in blocks for word in block.tokens)
    actual_sizes, planned_sizes = Counter(), Counter()
    for doc_id, text in docs.select("doc_id", "text").collect():
        actual_sizes[doc_id] += len(text.split())
        word_counts.subtract(text.split())
    for row in mix.usage().collect():
        planned_sizes[row.doc_id] += row.taken

    assert docs.columns == mix.docs.columns
    assert not any(word_counts.values()) and actual_sizes == planned_sizes
    assert sorted(block.shard * 50 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.tokens) != 64 for block in blocks) <= 2 * mix.sources.count()
    assert len({(block.source, block.epoch, block.block) for block in blocks}) == len(
        blocks
    )


def test_plan_is_independent_of_row_order_and_partitioning(
    spark, mix, no_broadcast, many_tasks
):
    shuffled_mix = plan_mix(create_corpus(spark, ROWS[::-1]).repartition(5), MIX_CONFIG)
    assert row_counts(shuffled_mix.usage(), "*") == row_counts(mix.usage(), "*")


def test_excludes_unweighted_sources_and_caps_sampling_at_max_epochs(spark):
    config = MixConfig(
        weights_by_name({"a": 1, None: 3}), budget=5, max_epochs=3, block_words=2
    )
    docs = create_corpus(
        spark, [(1, "x y z", "a"), (2, "x y", None), (3, "x y z", "c"), (4, "", "d")]
    )
    assert dict(plan_mix(docs, config).usage().select("doc_id", "taken").collect()) == {
        1: 9,
        2: 6,
        3: 0,
        4: 0,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    empty_mix = plan_mix(create_corpus(spark, rows), MIX_CONFIG)
    assert (
        row_counts(empty_mix.usage(), "target", "taken")
        == Counter([(0, 0)] * len(rows))
        and empty_mix.blocks().isEmpty()
    )


def test_shard_counts_have_multinomial_variance(spark):
    sources = create_df(
        spark, "origin string, quota long", [("a", 30_000), ("b", 10_000)]
    )
    counts = (
        shard_counts(sources, MixConfig(round_robin_weights([1]), shard_blocks=100))
        .filter("origin = 'b'")
        .collect()
    )
    assert sum(row.slots for row in counts) == 10_000
    assert pvariance([row.slots for row in counts]) == pytest.approx(
        100 * 0.25 * 0.75, rel=0.25
    )


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_permute_index_produces_key_dependent_permutation(spark, size):
    index_columns = (permute_index(col("id"), lit(size), lit(key)) for key in "ab")
    permutation_a, permutation_b = zip(
        *spark.range(size).select(*index_columns).collect(), strict=True
    )
    assert sorted(permutation_a) == sorted(permutation_b) == list(range(size))
    assert sum(a == b for a, b in zip(permutation_a, permutation_b, strict=True)) <= 5
