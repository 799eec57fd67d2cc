"""Word shingle sets, represented as sorted 64-bit hashes.

Hash collisions only matter within the pair of documents being compared, so the collision
probability does not grow with corpus size.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, list[int]]:
    """Return the hashes of all words in ``texts``, in order, and the offsets delimiting each text's words.

    Texts are split on ASCII whitespace and A-Z is lowercased. Hashing of short words is vectorized,
    eight bytes at a time.
    """
    data = b" ".join([b"", *texts, b" " * 8]).lower()
    boundaries = (
        np.flatnonzero(np.diff(np.frombuffer(data.translate(_IS_SPACE), bool))) + 1
    )
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    hashes = lengths.astype(np.uint64) * _MULTIPLIER
    pending = slice(None)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        chunks = uint64_windows[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            lengths[pending] - offset, mode="clip"
        )
        hashes[pending] = _mix_bits(hashes[pending] ^ chunks)
        pending = np.flatnonzero(lengths > offset + 8)
    for index in pending:
        hashes[index] = xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return (
        hashes,
        np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        ).tolist(),
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective avalanche mix in place, so that every output bit depends on all input bits."""
    for _ in range(2):
        values ^= values >> np.uint64(32)
        values *= _MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words. Shorter input gives one shingle; empty input gives none."""
    width = min(width, len(words))
    count = len(words) - width + 1
    hashes = words[:count].copy()
    for offset in range(1, width):
        hashes *= _MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
        hashes += words[offset : offset + count]
    return hashes


def shingle_lists(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the ``shingle_hashes`` of each text as signed integers, matching Spark's ``LongType``."""
    words, offsets = word_hashes(texts)
    shingles = shingle_hashes(words, width)
    return [
        (
            shingles[start : end - width + 1]
            if end - start >= width
            else shingle_hashes(words[start:end], width)
        ).view(np.int64)
        for start, end in pairwise(offsets)
    ]


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, in ascending order."""
    sorted_hashes = map(np.sort, shingle_lists(texts, width))
    return [
        np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        for hashes in sorted_hashes
    ]


def set_digest(shingles: np.ndarray) -> bytes:
    """Return a 128-bit fingerprint of a set produced by ``shingle_sets``."""
    return xxh3_128_digest(shingles.tobytes())
