"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Based on Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation sequencing
datasets" (2012). Step j inserts the suffix of length j of every string. It reads the previous step's
arrays from one sequential file and writes the updated arrays to another, computing the next step's
insertion positions in the same pass. Suffixes are never compared directly.

Each entry packs a suffix's preceding symbol into the low byte, and its LCP with the previous
suffix in sorted order into the remaining bits.
"""

import uuid
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

_SYMBOLS = np.arange(256, dtype=np.uint8)
_UNSEEN = -1


@dataclass(frozen=True)
class SpillConfig:
    """Spill location, spill threshold and block size for the intermediate arrays.

    Arrays of up to ``buffer_bytes`` stay in memory. Larger ones spill to files in ``folder``, a path
    or URI that PyArrow can open.
    """

    folder: str
    buffer_bytes: int = 1 << 18
    block_entries: int = 1 << 17


class _SequentialBuffer:
    """A spillable byte buffer that is written once and then read once, both sequentially."""

    def __init__(self, config: SpillConfig):
        self._storage = config
        self._stream = self._path = self._system = self._folder = None

    def record(self, size: int) -> None:
        """Discard the current contents and prepare to write ``size`` bytes."""
        self.close()
        if size <= self._storage.buffer_bytes:
            self._stream = pa.BufferOutputStream()
            return
        if self._system is None:
            self._system, self._folder = FileSystem.from_uri(
                self._storage.folder.replace("s3a://", "s3://", 1)
            )
        self._path = f"{self._folder}/{uuid.uuid4().hex}.tape"
        self._stream = self._system.open_output_stream(self._path)

    def write(self, entries: np.ndarray) -> None:
        self._stream.write(entries)

    def rewind(self) -> None:
        if self._path is None:
            self._stream = pa.BufferReader(self._stream.getvalue())
        else:
            self._stream.close()
            self._stream = self._system.open_input_stream(self._path)

    def read(self, count: int, dtype: np.dtype) -> np.ndarray:
        return (
            np.frombuffer(self._stream.read_buffer(count * dtype.itemsize), dtype)
            if count
            else np.empty(0, dtype)
        )

    def close(self) -> None:
        if self._stream is not None:
            self._stream.close()
            if self._path is not None:
                self._system.delete_file(self._path)
        self._stream = self._path = None


class _Insertions(NamedTuple):
    """Suffixes to insert, sorted by row, with their string indices and their LCPs with the rows above and below."""

    rows: np.ndarray
    strings: np.ndarray
    above: np.ndarray
    below: np.ndarray


class _Scan:
    """A single pass over the entries that finds the sort position of each new suffix's one-symbol extension.

    An extension's neighbors are the extensions of the nearest rows with the same preceding
    symbol. Its LCP with each neighbor is the minimum LCP between the two rows, plus one.
    """

    def __init__(self, num_suffixes: int):
        self.counts = np.zeros(256, np.int64)
        self.ranks = np.empty(num_suffixes, np.int64)
        self.above = np.empty(num_suffixes, np.int64)
        self.below = np.full(num_suffixes, _UNSEEN)
        self._least_since = np.full(256, _UNSEEN)
        self._last_new = np.full(256, _UNSEEN)

    def add(
        self,
        block: np.ndarray,
        is_new: np.ndarray,
        new_pos: np.ndarray,
        first_suffix: int,
    ) -> None:
        """Process the next block. ``new_pos`` locates its new suffixes, which are numbered from ``first_suffix``."""
        symbols = block.astype(np.uint8)
        order = np.argsort(symbols, kind="stable")
        bounds = np.append(np.searchsorted(symbols, _SYMBOLS, sorter=order), len(block))
        present = np.flatnonzero(np.diff(bounds))
        sorted_pos = np.flatnonzero(is_new.take(order, mode="clip"))
        sorted_pos = sorted_pos[np.argsort(order[sorted_pos])]
        new_symbols = symbols[new_pos].astype(np.intp)
        is_first = sorted_pos == bounds[new_symbols]
        is_last = sorted_pos + 1 == bounds[new_symbols + 1]

        # The sentinel entry represents an empty range and allows a range to extend to the end of the block.
        padded = np.append(block, ~np.zeros(1, block.dtype))
        prev_pos = np.where(is_first, -1, order[sorted_pos - 1])
        next_pos = np.where(
            is_last, len(block) - 1, order.take(sorted_pos + 1, mode="clip")
        )
        lcp_above = _range_min_lcp(padded, prev_pos + 1, new_pos + 1)
        lcp_below = _range_min_lcp(padded, new_pos + 1, next_pos + 1)
        head_min, tail_min = _boundary_min_lcp(
            padded, order[bounds[present]], order[bounds[present + 1] - 1]
        )

        pending = self._last_new[present]
        self.below[pending[pending >= 0]] = np.minimum(
            self._least_since[present], head_min
        )[pending >= 0]
        suffix_slice = slice(first_suffix, first_suffix + len(new_pos))
        self.ranks[suffix_slice] = (
            self.counts[new_symbols] + sorted_pos - bounds[new_symbols]
        )
        self.above[suffix_slice] = np.where(
            is_first, np.minimum(lcp_above, self._least_since[new_symbols]), lcp_above
        )
        self.below[suffix_slice] = np.where(is_last, _UNSEEN, lcp_below)

        self.counts += np.diff(bounds)
        np.minimum(self._least_since, int(block.min()) >> 8, out=self._least_since)
        self._least_since[present] = tail_min
        self._last_new[present] = _UNSEEN
        self._last_new[new_symbols[is_last]] = first_suffix + np.flatnonzero(is_last)


def _range_min_lcp(
    entries: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    bounds = np.column_stack([starts, stops]).ravel()
    return (np.minimum.reduceat(entries, bounds)[::2] >> 8).astype(np.int64)


def _boundary_min_lcp(
    entries: np.ndarray, first_pos: np.ndarray, last_pos: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum LCP up to and including each ``first_pos``, and after each ``last_pos``."""
    bounds = np.unique(np.concatenate([[0], first_pos + 1, last_pos + 1]))
    segment_min = (np.minimum.reduceat(entries, bounds) >> 8).astype(np.int64)
    forward_min = np.minimum.accumulate(segment_min)
    backward_min = np.minimum.accumulate(segment_min[::-1])[::-1]
    return (
        forward_min[np.searchsorted(bounds, first_pos + 1) - 1],
        backward_min[np.searchsorted(bounds, last_pos + 1)],
    )


def transform(
    strings: Sequence[bytes], max_lcp: int, config: SpillConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collection's BWT and its LCP array, capped at ``max_lcp``, in sorted suffix order.

    The first rows are the strings' empty suffixes, in input order. Each symbol is a byte value plus one, with
    0 reserved as the start-of-string sentinel. Strings must therefore not contain byte 255, which UTF-8 never uses.
    """
    count = len(strings)
    max_len = max(map(len, strings))
    padded = b"".join(string[::-1].ljust(max_len + 1, b"\xff") for string in strings)
    columns = np.ascontiguousarray(
        np.frombuffer(padded, np.uint8).reshape(count, -1).T
    ) + np.uint8(1)
    dtype = np.dtype(np.uint16 if max_lcp < 256 else np.uint32)

    insertions = _Insertions(
        np.arange(count),
        np.arange(count),
        np.zeros(count, np.int64),
        np.zeros(count, np.int64),
    )
    total = 0
    with closing(_SequentialBuffer(config)) as source, closing(
        _SequentialBuffer(config)
    ) as target:
        for column in columns:
            symbols = column[insertions.strings]
            total += len(symbols)
            target.record(total * dtype.itemsize)
            scan = _insert_suffixes(
                source, target, insertions, symbols, total, dtype, config.block_entries
            )
            target.rewind()
            source, target = target, source
            insertions = _extend_suffixes(
                insertions.strings, symbols, scan, count, max_lcp
            )
        entries = source.read(total, dtype)
        return entries.astype(np.uint8), entries >> 8


def _insert_suffixes(
    source: _SequentialBuffer,
    target: _SequentialBuffer,
    insertions: _Insertions,
    symbols: np.ndarray,
    total: int,
    dtype: np.dtype,
    block_size: int,
) -> _Scan:
    """Copy ``source`` to ``target`` block by block, merging in the new suffixes."""
    scan = _Scan(len(symbols))
    entries = insertions.above << 8 | symbols
    for start in range(0, total, block_size):
        block = np.empty(min(block_size, total - start), dtype)
        stop = start + len(block)
        first, last, first_above, last_above = np.searchsorted(
            insertions.rows, [start, stop, start - 1, stop - 1]
        )
        new_pos = insertions.rows[first:last] - start
        is_new = np.zeros(len(block), bool)
        is_new[new_pos] = True
        block[~is_new] = source.read(len(block) - len(new_pos), dtype)
        block[new_pos] = entries[first:last]
        next_pos = insertions.rows[first_above:last_above] + 1 - start
        block[next_pos] = (
            insertions.below[first_above:last_above] << 8 | block[next_pos] & 0xFF
        )
        scan.add(block, is_new, new_pos, first)
        target.write(block)
    return scan


def _extend_suffixes(
    string_ids: np.ndarray,
    symbols: np.ndarray,
    scan: _Scan,
    num_strings: int,
    max_lcp: int,
) -> _Insertions:
    """Extend each suffix by one symbol for the next step, skipping strings that are fully processed."""
    active_idx = np.argsort(symbols, kind="stable")[np.count_nonzero(symbols == 0) :]
    bucket_starts = num_strings + np.cumsum(scan.counts) - scan.counts - scan.counts[0]
    return _Insertions(
        bucket_starts[symbols[active_idx]] + scan.ranks[active_idx],
        string_ids[active_idx],
        np.minimum(scan.above[active_idx] + 1, max_lcp),
        np.minimum(scan.below[active_idx] + 1, max_lcp),
    )


def find_repeat_offsets(
    strings: Sequence[bytes], lengths: np.ndarray, config: SpillConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's first and last offset of a repeated substring of ``lengths`` bytes, or -1 if none."""
    symbols, lcp = transform(strings, int(lengths.max()), config)
    longest_match = np.maximum(lcp, np.append(lcp[1:], lcp[0]))
    lf_mapping = np.empty(len(symbols), np.int32)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(
        len(symbols), dtype=np.int32
    )

    # Walk each string backward through the LF mapping to visit the row of each of its suffixes.
    offsets = np.array([len(string) for string in strings])
    rows = np.arange(len(strings))
    first = np.full(len(strings), -1)
    last = np.full(len(strings), -1)
    for _ in range(offsets.max()):
        rows, offsets = lf_mapping[rows], offsets - 1
        match_offsets = np.where(longest_match[rows] >= lengths, offsets, -1)
        first = np.where(match_offsets >= 0, match_offsets, first)
        last = np.maximum(last, match_offsets)
    return first, last
