"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    *(
        "key",
        "row",
        "size",
        "score",
        "digest",
        "count",
        "tokens",
        "bytes",
        "block",
        "origin",
        "epoch",
        "pieces",
    ),
    *(
        "secrets",
        "token_ids",
        "label",
        "quality",
        "host",
        "wrapper",
        "shard",
        "rank",
        "words",
        "_salt",
        "dotted.name",
    ),
)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "tu",
        "ras",
        "vin",
        "dé",
        "or",
        "sha",
        "pe",
        "ul",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def mutate_text(text: str, seed: int, n_changes: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, source)`` rows covering nulls, empty and very long texts, and duplicate rows and ids."""
    return [
        (900, None, "a"),
        (901, "", None),
        (902, " \t\n", "b"),
        (None, generate_text(903, 80), "a"),
        (None, None, None),
        *[(904, generate_text(904, 90), "b")] * 3,
        (905, generate_text(905, 60), "a"),
        (905, generate_text(906, 70), None),
        (907, generate_text(907, 30_000), "b"),
        (-908, "Ünï 😀 code\x00 İK", "é"),
        (2**62, "one two", "a"),
    ]


def create_corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)``, plus ``CLASHING_COLUMNS``."""
    padded = [(*row, "a")[:3] for row in rows]
    return with_clashing_columns(
        create_df(spark, "doc_id long, text string, source string", padded).repartition(
            3
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns as a multiset of row tuples."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def components_by_brute_force(
    rows: list[tuple], threshold_pct: int = 80, width: int = 5
) -> Counter:
    """Compute ``(doc_id, n_shingles, component_id, n_links)`` rows from all-pairs Jaccard similarity."""
    shingle_sets = [shingles(row[1], width) for row in rows]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 100 * len(a & b) >= threshold_pct * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    result = Counter()
    for i, row in enumerate(rows):
        visited = [i]
        for node in visited:
            visited.extend(set(adjacency[node]).difference(visited))
        component_id = min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )
        result[row[0], len(shingle_sets[i]), component_id, len(adjacency[i])] += 1
    return result


def near_duplicate_rows() -> list[tuple]:
    """Return rows with a large loose cluster, a chain, borderline pairs, shared boilerplate, short texts and edge cases."""
    base = generate_text(1, 200)
    boilerplate = generate_text(2, 60)
    texts = [mutate_text(base, seed, seed % 7) for seed in range(70)]
    texts.append(generate_text(3, 150))
    for step in range(12):
        texts.append(mutate_text(texts[-1], 100 + step, 2))
    texts += [
        f"{boilerplate} {generate_text(200 + seed, seed)}" for seed in range(1, 30)
    ]
    unique_words = [f"n{i}" for i in range(104)]
    texts += [" ".join(unique_words[:length]) for length in (104, 84, 83, 67)]
    texts += [
        "One TWO",
        "one\ttwo ",
        "one two three",
        "É x",
        "é x",
        generate_text(903, 80),
        mutate_text(generate_text(906, 70), 5, 1),
    ]
    return [
        *((len(texts) - index, text) for index, text in enumerate(texts)),
        *edge_case_rows(),
    ]
