import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pytest
import tokenizers

from tests.helpers import create_df
from tests.llm.corpora import create_corpus, edge_case_rows, row_counts
from tilth.llm.bpe import MergeTable, merge_long_word, read_vocabulary
from tilth.llm.queries import (
    TOKENIZER_FILE,
    load_tokenizer,
    read_table,
    token_round_trip,
)


@pytest.fixture(scope="module")
def vocabulary_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(vocabulary_file):
    return tokenizers.Tokenizer.from_file(str(vocabulary_file))


def test_token_ids_match_reference_tokenizer_and_round_trip(spark, library):
    texts = [
        "it's we'LL  two   spaces \n\n x\t",
        "a<|endoftext|> b <|endoftext|",
        "=" * 5_001,
    ]
    texts += ["ab" * 40_000, " " * 999]
    rows = [*enumerate(texts), *edge_case_rows()]
    tokenizer = load_tokenizer(spark)

    result = tokenizer.decode(tokenizer.encode(create_corpus(spark, rows))).collect()

    assert len(result) == len(rows)
    for row in result:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "") and row.tokens == "extra"


def test_unicode_pretokenization_matches_reference_tokenizer(spark, library):
    codepoints = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x2A000, 0x34000, 7),
        0xE0100,
        0x10FFFF,
    ]
    texts = [
        "".join(f"{chr(cp)}'s" for cp in codepoints[i : i + 500])
        for i in range(0, len(codepoints), 500)
    ]
    whitespace_candidates = map(
        chr, (*range(0x100), *range(0x2000, 0x2070), 0x180E, 0xFEFF)
    )
    texts += [f"a  {char}  b{char}\n\nc" for char in whitespace_candidates]
    for row in (
        load_tokenizer(spark)
        .encode(create_corpus(spark, list(enumerate(texts))))
        .collect()
    ):
        assert (
            row.token_ids == library.encode(row.text, add_special_tokens=False).ids
        ), ascii(row.text[:4])


def test_report_digests_match_reference_tokenizer(spark, data_root, library):
    sf_dir = str(data_root / "sf0.001")
    expected = Counter()
    for doc_id, text in (
        read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = library.encode(text, add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        expected[
            doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        ] += 1
    assert row_counts(token_round_trip(spark, sf_dir), "*") == expected


def test_decoding_edge_case_ids_matches_reference_tokenizer(spark, library):
    id_lists = [[447], [15496, 447, 995], [50256], [15496, 99_999], []]
    df = create_df(
        spark,
        "token_ids array<int>",
        [*((ids,) for ids in id_lists), ([None, -1, 15496],), (None,)],
    )
    decoded = [row.decoded for row in load_tokenizer(spark).decode(df).collect()]
    assert decoded == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "Hello",
        "",
    ]


def test_long_word_heap_merge_matches_rank_array_merge(vocabulary_file):
    vocabulary = read_vocabulary(vocabulary_file)
    rng = random.Random(0)
    alphabets = rng.choices([b"a", b"the", b"-=", b"etaoinshr"], k=500)
    words = [
        bytes(rng.choices(alphabet, k=rng.randint(1, 90))) for alphabet in alphabets
    ]
    groups = MergeTable(vocabulary).apply(words)
    actual = {
        index: ids.tolist()
        for group in groups
        for index, ids in zip(*group, strict=True)
    }
    assert actual == {
        index: merge_long_word(word, vocabulary) for index, word in enumerate(words)
    }


def test_rejects_non_byte_level_tokenizer(vocabulary_file):
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(vocabulary_file.with_name("word_bpe_49k.json"))
