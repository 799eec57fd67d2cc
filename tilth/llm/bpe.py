"""Byte-level byte-pair encoding (BPE) and decoding, with a vocabulary in the ``tokenizers`` JSON format."""

import heapq
import json
import re
from array import array
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from tokenizers.pre_tokenizers import ByteLevel

from tilth.llm.batches import map_texts, iter_chunks

# The byte-level pre-tokenization regex, with explicit character classes for ASCII and Latin letters.
_LETTERS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
_SPACES = r"\x09-\x0d\x20"
_PRETOKENIZE_PATTERN = re.compile(
    rf" ?[{_LETTERS}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[0-9]+| ?[^{_SPACES}{_LETTERS}0-9]+"
    rf"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)
_UNCOVERED_CHARS_PATTERN = re.compile(rf"[^\x00-\x7f{_LETTERS}]+")

_NO_MERGE = np.iinfo(np.int32).max
_SHORT_WORD_BYTES = 64


class Vocabulary(NamedTuple):
    """Token ids, merge ranks, and the ids of special tokens, which are never split."""

    ids: dict[bytes, int]
    ranks: dict[tuple[bytes, bytes], int]
    specials: dict[str, int]


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Load a plain byte-level BPE vocabulary, rejecting files with settings that would change the token ids."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens", [])
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or spec.get("normalizer")
        or any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        or any(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The format stores printable Latin-1 bytes as is, and maps the rest to code points starting at U+0100.
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)).difference(printable_bytes)), 0x100)
    )

    def to_bytes(token: str) -> bytes:
        return token.translate(unicode_to_byte).encode("latin-1")

    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    return Vocabulary(
        {
            to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
            if token not in special_tokens
        },
        {
            (to_bytes(left), to_bytes(right)): rank
            for rank, (left, right) in enumerate(merges)
        },
        special_tokens,
    )


class Tokenizer:
    """Encodes and decodes DataFrame columns using a vocabulary that is broadcast once."""

    def __init__(self, spark: SparkSession, path: str | Path):
        self._shared = spark.sparkContext.broadcast(tuple(read_vocabulary(path)))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each row's full ``text`` into a ``token_ids`` column. Null text produces an empty array.

        Special tokens are not added, but any that appear in the text are mapped to their ids. Rows are
        encoded independently, so duplicates and other columns are preserved.
        """
        broadcast = self._shared
        token_ids = map_texts(
            col("text"),
            lambda: _Encoder(Vocabulary(*broadcast.value)).encode_all,
            "array<int>",
        )
        return docs.withColumn("token_ids", token_ids)

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode each row's ``token_ids``, including special tokens, into a ``decoded`` column.

        Null and unknown ids are skipped, and a null array decodes to an empty string. Invalid
        UTF-8 sequences become replacement characters.
        """
        return df.withColumn("decoded", self._decoded(col("token_ids")))

    def _decoded(self, token_ids: Column) -> Column:
        broadcast = self._shared

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decode_table = _build_decode_table(Vocabulary(*broadcast.value))
            for batch in batches:
                for (id_lists,) in iter_chunks(batch):
                    yield _decode_ids(id_lists, decode_table)

        return arrow_udf(decode_batches, "string")(token_ids)


class MergeTable:
    """BPE merge rules stored as sorted arrays, for vectorized merging of many words."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.ids
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        merges = sorted(
            (ids[a] << 32 | ids[b], rank, ids[a + b])
            for (a, b), rank in vocabulary.ranks.items()
        )
        self._pairs, self._ranks, merged_ids = np.array(
            [*merges, (np.iinfo(np.int64).max, _NO_MERGE, 0)]
        ).T.copy()
        self._merged = np.zeros(max(vocabulary.ranks.values(), default=0) + 1, np.int32)
        self._merged[self._ranks[:-1]] = merged_ids[:-1]
        self._byte_ranks = self._rank(self._byte_ids[:, None], self._byte_ids)

    def apply(self, words: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Tokenize short words, yielding word indices and a matrix with one row of token ids per word.

        Words with the same token count form the rows of two contiguous arrays: one of token ids and one
        of merge ranks for adjacent pairs. Each step merges the lowest-ranked pair in every row
        (leftmost on ties) and recomputes the two neighboring ranks. Those rows are then
        stacked with the words that started one token shorter.
        """
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.intp, len(words))
        starts = np.cumsum(sizes) - sizes
        max_len = sizes.max(initial=1)
        word_idx, tokens, ranks = np.empty(0, np.intp), *(
            np.empty((0, n), np.int32) for n in (max_len, max_len - 1)
        )
        for width in range(max_len, 0, -1):
            new_idx = np.flatnonzero(sizes == width)
            word_bytes = data[starts[new_idx, None] + np.arange(width)]
            word_idx = np.append(word_idx, new_idx)
            tokens = np.vstack([tokens, self._byte_ids[word_bytes]])
            ranks = np.vstack(
                [ranks, self._byte_ranks[word_bytes[:, :-1], word_bytes[:, 1:]]]
            )
            can_merge = ranks.min(axis=1, initial=_NO_MERGE) != _NO_MERGE
            yield word_idx[~can_merge], tokens[~can_merge]
            if width > 1:
                word_idx, (tokens, ranks) = word_idx[can_merge], self._merge_once(
                    tokens[can_merge], ranks[can_merge]
                )

    def _merge_once(
        self, tokens: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(tokens))
        merge_pos = ranks.argmin(axis=1)
        columns = np.arange(ranks.shape[1])
        tokens = np.where(columns < merge_pos[:, None], tokens[:, :-1], tokens[:, 1:])
        tokens[rows, merge_pos] = self._merged[ranks[rows, merge_pos]]
        ranks = np.where(columns[:-1] < merge_pos[:, None], ranks[:, :-1], ranks[:, 1:])
        for neighbor_pos in (merge_pos - 1, merge_pos):
            in_bounds = (neighbor_pos >= 0) & (neighbor_pos < ranks.shape[1])
            row = rows[in_bounds]
            pair_pos = neighbor_pos[in_bounds]
            ranks[row, pair_pos] = self._rank(
                tokens[row, pair_pos], tokens[row, pair_pos + 1]
            )
        return tokens, ranks

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        positions = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[positions] == pairs, self._ranks[positions], _NO_MERGE
        ).astype(np.int32)


def merge_long_word(word: bytes, vocabulary: Vocabulary) -> list[int]:
    """Return the token ids of one word, using a heap to avoid the quadratic cost of rescanning a long word."""
    size = len(word)
    next_pos = array("i", range(1, size + 2))
    prev_pos = array("i", range(-1, size))

    def heap_key(start: int) -> int | None:
        """Pack the rank and position of the pair at ``start`` into one integer, or return None if it cannot merge."""
        if start < 0 or (middle := next_pos[start]) >= size:
            return None
        rank = vocabulary.ranks.get(
            (word[start:middle], word[middle : next_pos[middle]])
        )
        return None if rank is None else rank * size + start

    heap = sorted(key for key in map(heap_key, range(size)) if key is not None)
    while heap:
        key = heapq.heappop(heap)
        start = key % size
        if heap_key(start) == key:
            middle = next_pos[start]
            next_pos[start], prev_pos[next_pos[middle]], next_pos[middle] = (
                next_pos[middle],
                start,
                size + 1,
            )
            for new_key in (heap_key(prev_pos[start]), heap_key(start)):
                if new_key is not None:
                    heapq.heappush(heap, new_key)
    return [
        vocabulary.ids[word[start : next_pos[start]]]
        for start in range(size)
        if next_pos[start] <= size
    ]


class _CharClassMap(dict):
    """Maps each code point to an ASCII character of the same class: letter, number, symbol or whitespace.

    Unicode tables differ between libraries, so the class is looked up through ``tokenizers`` and cached.
    """

    def __missing__(self, code_point: int) -> str:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self[code_point] = next(
            (char for char in "a1!" if len(pre_tokenize(char + chr(code_point))) == 1),
            "\t",
        )
        return self[code_point]


class _Encoder:
    """Encodes texts one chunk at a time, tokenizing each distinct word once per chunk."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._merges = MergeTable(vocabulary)
        self._stand_ins = _CharClassMap()
        longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self._around_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

    def encode_all(self, texts: list[bytes]) -> list[np.ndarray]:
        # Each split alternates between regular text (even indices) and special tokens (odd indices).
        split_texts = [self._around_specials(text.decode()) for text in texts]
        encoded = iter(
            self._encode(
                [self._words(part) for parts in split_texts for part in parts[::2]]
            )
        )
        special_ids = self._vocabulary.specials
        return [
            np.concatenate(
                [
                    np.int32([special_ids[part]]) if i % 2 else next(encoded)
                    for i, part in enumerate(parts)
                ]
            )
            for parts in split_texts
        ]

    def _words(self, text: str) -> list[str]:
        masked, num_replaced = _UNCOVERED_CHARS_PATTERN.subn(
            lambda match: match[0].translate(self._stand_ins), text
        )
        words = _PRETOKENIZE_PATTERN.findall(masked)
        if not num_replaced:
            return words
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, words), initial=0))
        ]

    def _encode(self, texts: list[list[str]]) -> list[np.ndarray]:
        words = (
            pa.array(list(chain.from_iterable(texts)), pa.string())
            .cast(pa.binary())
            .dictionary_encode()
        )
        tokens = self._tokens(words.dictionary).take(words.indices)
        end_offsets = tokens.offsets.to_numpy()[
            np.cumsum([len(text) for text in texts])
        ]
        return np.split(tokens.values.to_numpy(), end_offsets[:-1])

    def _tokens(self, words: pa.Array) -> pa.ListArray:
        is_long = pc.binary_length(words).to_numpy() > _SHORT_WORD_BYTES
        short_idx = np.flatnonzero(~is_long)
        groups = [
            (short_idx[idx], ids)
            for idx, ids in self._merges.apply(words.take(short_idx).to_numpy(False))
        ]
        for index in np.flatnonzero(is_long):
            groups.append(
                (
                    np.array([index]),
                    np.int32([merge_long_word(words[index].as_py(), self._vocabulary)]),
                )
            )
        sizes = np.concatenate([[0], *(np.full(*ids.shape) for _, ids in groups)])
        values = np.concatenate([ids.ravel() for _, ids in groups])
        id_lists = pa.ListArray.from_arrays(np.cumsum(sizes, dtype=np.int32), values)
        return id_lists.take(np.argsort(np.concatenate([idx for idx, _ in groups])))


def _build_decode_table(vocabulary: Vocabulary) -> pa.Array:
    """Build an array of token bytes indexed by id, with a trailing empty entry for unknown ids."""
    id_to_token = {token_id: token for token, token_id in vocabulary.ids.items()}
    id_to_token |= {
        token_id: token.encode() for token, token_id in vocabulary.specials.items()
    }
    return pa.array(
        [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 2)],
        pa.binary(),
    )


def _decode_ids(id_lists: pa.Array, decode_table: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(decode_table) - 1
    tokens = decode_table.take(
        np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    )
    offsets = np.append(
        0, np.cumsum(pc.list_value_length(id_lists).fill_null(0))
    ).astype(np.int32)
    texts = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )
