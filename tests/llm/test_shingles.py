import random
from itertools import pairwise

import pytest

from tests.llm.corpora import near_duplicate_rows, shingles
from tilth.llm.shingles import shingle_sets, word_hashes


def test_word_hashes_match_iff_words_match_ignoring_case():
    rng = random.Random(0)
    fragments = [
        b"a",
        b"A",
        b"b",
        b"\x00",
        b"\x1f",
        "\xa0".encode(),
        b"a" * 8,
        b"a" * 15,
        b" ",
        b"\x0b",
    ]
    texts = [
        b"".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3_000)
    ]

    hashes, offsets = word_hashes(texts)

    assert [end - start for start, end in pairwise(offsets)] == [
        len(text.split()) for text in texts
    ]
    words = [word for text in texts for word in text.lower().split()]
    assert (
        len(set(zip(words, hashes.tolist(), strict=True)))
        == len(set(words))
        == len(set(hashes.tolist()))
    )


@pytest.mark.parametrize("width", [1, 5])
def test_shingles_are_independent_of_batching(width):
    texts = [(row[1] or "").encode() for row in near_duplicate_rows()]
    for text, shingle_set in zip(texts, shingle_sets(texts, width), strict=True):
        assert shingle_set.tolist() == shingle_sets([text], width)[0].tolist()
        assert len(shingle_set) == len(shingles(text.decode(), width))


def test_texts_without_words_have_no_shingles():
    assert shingle_sets([], 5) == []
    assert [len(shingle_set) for shingle_set in shingle_sets([b"", b" \n"], 5)] == [
        0,
        0,
    ]
