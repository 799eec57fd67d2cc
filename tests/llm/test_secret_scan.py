"""Tests for secret detection and redaction. All keys and passwords are fake."""

import base64
import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import executed_plan
from tests.llm.corpora import create_corpus, edge_case_rows, row_counts
from tilth.llm import randomness
from tilth.llm.queries import read_table, secret_report
from tilth.llm.secret_scan import find_secrets, redact_secrets

ASSIGNMENT = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def pattern_spans(text: str | None) -> list[tuple]:
    text = text or ""
    spans = [
        ("assign", *m.span()) for m in re.finditer(ASSIGNMENT, text) if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def find_random_secrets(spark, texts: list[str]) -> list[str]:
    rows = find_secrets(create_corpus(spark, list(enumerate(texts)))).collect()
    return [
        row.text[span.start : span.end]
        for row in rows
        for span in row.secrets
        if span.kind == "random"
    ]


def test_pattern_spans_match_python_regex(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "é",
        "AKIA",
        "Q7" * 4,
        "0af" * 4,
        "ab",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        "token:token:abcdefg",
        "a" * 23,
        "AKIA" + "B" * 15,
        "😀 secret=abcdef " * 3_000,
        "f" * 100_000,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]

    scanned_rows = find_secrets(create_corpus(spark, rows)).collect()

    assert len(scanned_rows) == len(rows)
    for row in scanned_rows:
        assert [
            tuple(span) for span in row.secrets if span.kind != "random"
        ] == pattern_spans(row.text)


def test_report_hashes_pattern_spans_without_false_positives(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = Counter()
    for doc_id, text in (
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    ):
        spans = pattern_spans(text)
        digest = hashlib.sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        ).hexdigest()
        kind_counts = Counter(kind for kind, _, _ in spans)
        expected[
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
            bool(spans),
        ] += 1
    report = secret_report(spark, data_dir)
    assert row_counts(report, *report.columns[:5], col("spans") != "") == expected
    assert not re.search("Python|Arrow|Exchange", executed_plan(report))


@pytest.mark.parametrize(
    "encode",
    [base64.b16encode, base64.b32encode, base64.b64encode, base64.urlsafe_b64encode],
)
def test_detects_random_keys_in_each_encoding(spark, encode):
    keys = [encode(random.Random(seed).randbytes(30)).decode() for seed in range(400)]
    detected_keys = find_random_secrets(spark, [f"use {key} here" for key in keys])
    assert set(detected_keys) <= set(keys) and len(detected_keys) >= 0.97 * len(keys)


def test_words_paths_and_repetitive_strings_are_not_flagged_as_random(spark):
    texts = [
        "Donaudampfschifffahrtsgesellschaft",
        "INTERNATIONALIZATIONS",
        "abstractSingletonProxyFactoryBeanBuilder",
        "/usr/local/lib/python3/site-packages/numpy",
        "how-to-grow-winter-wheat-in-2024",
        "123456789012345678901234567890",
        "0123456789ABCDEF0123456789ABCDEF0123456789ABCDEF",
        "A1A1A1A1A1A1A1A1A1A1A1A1",
        "-" * 40,
    ]
    assert find_random_secrets(spark, texts) == []


def test_each_randomness_test_detects_its_target_pattern(spark):
    def compute_p_values(token: str):
        return (
            spark.range(1)
            .select(randomness.randomness_p_values(lit(token), lit("0123456789abcdef")))
            .first()[0]
        )

    ascending = compute_p_values("0123456789abcdef" * 4)
    alternating = compute_p_values("08192a3b4c5d6e7f" * 4)
    assert (
        min(ascending.symbols, ascending.classes) > 0.9
        and max(ascending.runs, ascending.serial) < 1e-6
    )
    assert alternating.runs == pytest.approx(math.erfc(math.sqrt(63 / 2)), rel=0.01)
    assert compute_p_values("77787887" * 8).symbols < 1e-9


def test_rejection_cutoff_uses_step_up_procedure(spark):
    cutoffs = (
        randomness.rejection_cutoff(lit(p), 0.1)
        for p in ([0.9, 0.07, 0.06, 0.01], [0.9, 0.06])
    )
    assert tuple(spark.range(1).select(*cutoffs).first()) == (0.07, -1)


def test_redaction_merges_overlapping_secrets_and_preserves_clean_rows(spark):
    key = "3fdf5a35c7b8d733c0b5c7d364eda8ac88d929d1"
    docs = create_corpus(
        spark,
        [
            (1, f'😀 token = "{key}" and AKIA{"X" * 16}'),
            (2, f"{key}!"),
            *edge_case_rows(),
        ],
    )
    expected = [
        (1, '😀 [REDACTED]" and [REDACTED]'),
        (2, "[REDACTED]!"),
        *(row[:2] for row in edge_case_rows()),
    ]
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns and row_counts(
        redacted_df, "doc_id", "text"
    ) == Counter(expected)
