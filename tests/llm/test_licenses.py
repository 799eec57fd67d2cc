import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, xxhash64

from tests.helpers import executed_plan
from tests.llm.corpora import create_corpus, edge_case_rows, generate_text, row_counts
from tilth.llm.license_templates import PHRASES, TEMPLATES, Template
from tilth.llm.licenses import containment_join, scan_licenses
from tilth.llm.queries import license_report, read_table
from tilth.llm.staging import Workspace


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_mentions(text: str | None) -> list[tuple[int, str]]:
    words = split_words(text)
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    return [
        (i, label)
        for i in range(len(words))
        for ngram, label in phrases
        if words[i : i + len(ngram)] == ngram
    ]


@pytest.mark.parametrize("percent", [50, 70, 100])
def test_containment_join_filters_have_no_false_negatives(spark, percent):
    rng = random.Random(percent)

    def generate_random_text(max_words: int) -> str:
        return " ".join(
            rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=rng.randint(0, max_words))
        )

    templates = [
        Template(f"t{n}", f"t{n}", generate_random_text(14)) for n in range(25)
    ]
    rows = [
        (n, "\n\n".join(generate_random_text(30) for _ in range(3))) for n in range(80)
    ]
    expected = Counter()
    for doc_id, text in rows:
        for block, paragraph in enumerate(text.split("\n\n")):
            for template_index, template in enumerate(templates):
                template_bigrams = set(pairwise(split_words(template.text)))
                overlap = len(
                    template_bigrams.intersection(pairwise(split_words(paragraph)))
                )
                if template_bigrams and 100 * overlap >= percent * len(
                    template_bigrams
                ):
                    expected[
                        doc_id, block, template_index, overlap / len(template_bigrams)
                    ] += 1

    result_df = containment_join(
        create_corpus(spark, rows + rows[:5]), templates, percent / 100
    )

    assert (
        expected
        and row_counts(result_df, "key.doc_id", "block", "template", "containment")
        == expected
    )


def test_detects_notices_regardless_of_formatting_and_keeps_edge_case_rows(
    spark, no_broadcast
):
    wrapped = (
        TEMPLATES[0]
        .text.replace("this software", "this\n * library")
        .replace(", ", ",\n * ")
        .upper()
    )
    labels_by_text = {
        f"{generate_text(1, 500)} {wrapped} {generate_text(2, 500)}": ["mit"],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": [
            "cc-by-nc-sa"
        ],
        "It is licensed under the GNU Lesser General\nPublic_License.\n\nAll rights reserved": [
            "lgpl",
            "all-rights-reserved",
        ],
        "MIT-license; mit\n\nlicense, mité license, MİT License, apache license": [],
        "under the BSD license, says MIT": [],
    }
    rows = [
        *enumerate(labels_by_text),
        (None, "All rights reserved."),
        *edge_case_rows(),
    ]
    labels_by_text["All rights reserved."] = ["all-rights-reserved"]

    result = scan_licenses(create_corpus(spark, rows)).collect()

    assert Counter(
        (
            row.doc_id,
            row.n_words,
            tuple(map(tuple, row.mentions)),
            tuple(notice.label for notice in row.notices),
        )
        for row in result
    ) == Counter(
        (
            doc_id,
            len(split_words(text)),
            tuple(find_mentions(text)),
            tuple(labels_by_text.get(text, ())),
        )
        for doc_id, text, *_ in rows
    )


def test_splits_words_on_non_alphanumeric_ascii_without_regex_ranges(spark):
    # Synthetic data: the same notice with each kind of character between its words.
    separators = [*map(chr, range(256)), "\u2028", "\uffff", "\U0001f600"]
    rows = [
        *enumerate(f"under the MIT{char}License" for char in separators),
        *edge_case_rows(),
    ]

    result_df = scan_licenses(create_corpus(spark, rows).repartition(2))

    assert row_counts(
        result_df, "doc_id", "n_words", size("mentions"), size("notices")
    ) == Counter(
        (
            doc_id,
            len(split_words(text)),
            len(find_mentions(text)),
            len(find_mentions(text)),
        )
        for doc_id, text, *_ in rows
    )
    char_classes = re.findall(r"\[\^(.*?)\]", executed_plan(result_df))
    assert char_classes and not any("-" in char_class for char_class in char_classes)


def test_bigrams_join_on_hash_and_collisions_cause_no_false_matches(spark, monkeypatch):
    plans = {}
    original_stage = Workspace.stage
    original_xxhash64 = xxhash64

    def capture_plan_and_stage(workspace, df, stage_name):
        plans[stage_name] = executed_plan(df)
        return original_stage(workspace, df, stage_name)

    monkeypatch.setattr(Workspace, "stage", capture_plan_and_stage)
    monkeypatch.setattr(F, "xxhash64", lambda *columns: original_xxhash64(*columns) % 2)
    templates = [
        Template("reserved", "reserved", "All rights reserved"),
        Template("short", "short", "reserved"),
    ]
    rows = [
        (1, "ALL rights, reserved"),
        (2, "reserved rights all"),
        (3, "allr ights reserved"),
        (4, "reserved"),
    ]

    result_df = containment_join(
        create_corpus(spark, [*rows, *edge_case_rows()]), templates, 0.5
    )

    assert row_counts(result_df, "key.doc_id", "label", "containment") == Counter(
        [(1, "reserved", 1.0)]
    )
    assert (
        re.search(r"BroadcastHashJoin \[\(xxhash64", plans["blocks"])
        and "concat" not in plans["blocks"]
    )


def test_report_counts_license_mentions_in_sample_corpus(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    expected = Counter()
    for doc_id, text in (
        read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    ):
        positions, labels = (
            zip(*mentions, strict=True)
            if (mentions := find_mentions(text))
            else ((), ())
        )
        bounds = min(positions, default=None), max(positions, default=None)
        expected[
            doc_id,
            len(split_words(text)),
            len(positions),
            *bounds,
            ",".join(sorted(set(labels))),
        ] += 1
    report = license_report(spark, sf_dir).collect()
    assert Counter(row[:6] for row in report) == expected
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in report
    )
    assert all((row.score >= 0.8) == bool(row.labels) for row in report)


def test_empty_corpus_has_no_notices(spark):
    assert scan_licenses(create_corpus(spark, [])).isEmpty()
