import random
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import pytest

from tests.llm.corpora import create_corpus, mutate_text, edge_case_rows, generate_text
from tilth.llm import bwt
from tilth.llm.queries import read_table
from tilth.llm.repeats import RepeatSearchConfig, remove_repeats


def remove_repeats_brute_force(rows: list[tuple], length: int) -> Counter:
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    result = Counter()
    for row, text in zip(rows, texts, strict=True):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                repeat_mask[start : start + length] = b"\1" * length
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(text)), repeat_mask.__getitem__)
            if is_repeated
        ]
        retained_bytes = bytes(
            byte
            for byte, is_repeated in zip(text, repeat_mask, strict=True)
            if not is_repeated
        )
        result[
            row[0],
            len(text),
            tuple((run[0], run[-1] + 1) for run in runs),
            retained_bytes,
        ] += 1
    return result


def run_remove_repeats(docs, config: RepeatSearchConfig) -> Counter:
    rows = remove_repeats(docs, config).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


@pytest.mark.parametrize("seed", range(30))
def test_bwt_matches_naive_suffix_sort_and_cleans_up_spill_files(tmp_path, seed):
    rng = random.Random(seed)
    alphabet = rng.choice([b"a", b"ab", b"\0abc\xfe"])
    max_lcp = rng.choice([3, 200, 300])
    strings = [
        bytes(rng.choices(alphabet, k=rng.randint(0, 25)))
        for _ in range(rng.randint(1, 8))
    ]
    spill_config = bwt.SpillConfig(
        tmp_path.as_uri(), rng.choice([0, 40, 1 << 20]), rng.choice([1, 7, 1000])
    )

    symbols, lcp = bwt.transform(strings, max_lcp, spill_config)

    suffixes = sorted(
        (s[i:], n, s[i - 1] + 1 if i else 0)
        for n, s in enumerate(strings)
        for i in range(len(s) + 1)
    )
    assert symbols.tolist() == [symbol for _, _, symbol in suffixes]
    assert lcp.tolist() == [
        0,
        *(min(max_lcp, len(commonprefix([a[0], b[0]]))) for a, b in pairwise(suffixes)),
    ]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(buffer_bytes=0),
        RepeatSearchConfig(30, collection_pieces=50, crowd=3),
    ],
)
def test_removes_exactly_the_bytes_in_repeated_windows(spark, search):
    passage = generate_text(1, 150)
    line = generate_text(2, 25)
    length = search.min_length
    ascii_text = generate_text(3, 100).replace("é", "e")
    texts = [
        *(
            f"{generate_text(10 + n, n)} {mutate_text(passage, n, n % 4)} {generate_text(40 + n, 9)}"
            for n in range(12)
        ),
        *(
            f"{generate_text(70 + n % 9, 12)} {line} {generate_text(90 + n, 30)}"
            for n in range(20)
        ),
        *(
            f"<{ascii_text[:length]}>",
            f"[{ascii_text[:length]}]",
            f"<{ascii_text[-length + 1 :]}>",
            f"[{ascii_text[-length + 1 :]}]",
        ),
        *(
            "a" * length,
            "b" * (length + 1),
            "xyz " * 20_000,
            "é" * 150 + "è",
            f"{generate_text(4, 60)}|{generate_text(4, 60)}",
        ),
        generate_text(907, 30_000)[62_000:68_000],
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    assert run_remove_repeats(
        create_corpus(spark, rows), search
    ) == remove_repeats_brute_force(rows, length)


def test_sample_corpus_matches_brute_force_with_broadcast_disabled(
    spark, data_root, no_broadcast
):
    docs = read_table(spark, str(data_root / "sf0.001"), "documents")
    assert run_remove_repeats(docs, RepeatSearchConfig()) == remove_repeats_brute_force(
        docs.select("doc_id", "text").collect(), 200
    )


def test_remove_repeats_handles_empty_corpus(spark):
    assert remove_repeats(create_corpus(spark, [])).isEmpty()
