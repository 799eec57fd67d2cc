"""Exact substring deduplication: use suffix sorting to remove every long byte string repeated in a corpus.

A *window* is ``min_length`` consecutive bytes of a document, and its *anchor* (minimizer) is the
minimum hash of its shorter substrings. Identical windows have the same anchor, so suffixes only need
sorting within an anchor, and Spark can partition by anchor. Consecutive windows usually share an
anchor and are shuffled together as one *piece* of the document.

Each task uses ``bwt`` to build the Burrows-Wheeler transform and longest common prefixes of its
pieces, in batches of bounded size. Identical pieces are counted and deduplicated first, so a passage
that appears in a third of all documents is sorted once. Pieces with a unique anchor are filtered out.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    md5,
    sequence,
    sort_array,
    struct,
    unhex,
    zip_with,
)
from xxhash import xxh3_128_digest

from tilth import files
from tilth.llm import bwt
from tilth.llm.batches import map_rows
from tilth.llm.columns import row_key, text_bytes
from tilth.llm.staging import Workspace, join_with_key_counts, shuffle_tasks
from tilth.operators.joins import join_skewed
from tilth.scratch import new_scratch_path

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_BATCH_SIZE = 1 << 16
_DOC_KEY_COLUMNS = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Repeat search settings. Only ``min_length``, the minimum repeat length in bytes, affects the result.

    Pieces are sorted in batches of about ``collection_pieces``. An anchor with more than ``crowd`` distinct
    pieces is a hot key and is split into individual windows. Arrays larger than ``buffer_bytes`` spill to the
    shared scratch folder; if that is slow or inaccessible to PyArrow, use 16 MiB to keep them all in memory.
    """

    min_length: int = 200
    collection_pieces: int = 8192
    crowd: int = 1024
    buffer_bytes: int = 1 << 18

    def __post_init__(self):
        if min(self.min_length, self.collection_pieces, self.crowd) < 1:
            raise ValueError("min_length, collection_pieces and crowd must be positive")


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove repeated substrings and return ``(doc_id, n_bytes, removed, kept)`` for every row of ``docs``.

    A byte of the UTF-8 text is removed if it lies in a window that also occurs at another position, in
    any document; all occurrences are removed. ``removed`` lists the merged ``(start, end)`` spans, and
    ``kept`` holds the remaining bytes, which may include partial characters. A null text is treated as
    empty. Duplicate rows count as separate occurrences, and rows with a null id are included.
    Other input columns are ignored.
    """
    texts = docs.select(row_key().alias("key"), text_bytes(col("text")).alias("bytes"))
    with Workspace(docs.sparkSession) as workspace:
        spans_by_doc = _repeated_spans(workspace, texts, search).groupBy(
            struct(*_DOC_KEY_COLUMNS).alias("key")
        )
        span_bounds = spans_by_doc.agg(
            *(
                sort_array(collect_list(bound)).alias(bound)
                for bound in ("start", "end")
            )
        )
        removed_spans = workspace.result(
            span_bounds.select(
                "key", _merged(col("start"), col("end")).alias("removed")
            ),
            "removed",
        )

    joined_df = join_skewed(texts, removed_spans, ["key"], "left").withColumn(
        "removed", coalesce("removed", array())
    )
    kept_starts = array_prepend(col("removed.end"), 0)
    kept_ends = array_append(col("removed.start"), F.length("bytes"))
    segments = zip_with(
        kept_starts,
        kept_ends,
        lambda start, end: col("bytes").substr(start + 1, end - start),
    )
    # Casts between binary and string neither validate nor modify the bytes.
    kept_bytes = array_join(segments.cast("array<string>"), "").cast("binary")
    return joined_df.select(
        "key.doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "removed",
        kept_bytes.alias("kept"),
    )


def piece_starts(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each piece of ``data``.

    A new piece starts when the anchor changes or another occurrence of it enters the window. All
    windows in a piece therefore contain the same occurrence of the anchor, and no two are identical.
    """
    anchors = hashes = _substring_hashes(data, _anchor_length(length))
    num_compared = 1
    hashes_per_window = length - _anchor_length(length) + 1
    while num_compared < hashes_per_window:
        step = min(num_compared, hashes_per_window - num_compared)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        num_compared += step
    starts = np.flatnonzero(
        np.append(
            True,
            (anchors[1:] != anchors[:-1]) | (anchors[1:] == hashes[hashes_per_window:]),
        )
    )
    return starts, anchors[starts].view(np.int64)


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes (a power of two). Each step combines the hashes of two halves."""
    width = min(length, 8)
    hashes = (
        np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1) * _MULTIPLIER
    )
    while width < length:
        hashes ^= hashes >> np.uint64(29)
        hashes = hashes[:-width] * _MULTIPLIER + hashes[width:]
        width *= 2
    return hashes


def _anchor_length(window_length: int) -> int:
    """Return the largest power of two not exceeding a third of the window length, and at least 1."""
    return 1 << max(0, (window_length // 3).bit_length() - 1)


def _repeated_spans(
    workspace: Workspace, texts: DataFrame, search: RepeatSearchConfig
) -> DataFrame:
    """Return possibly overlapping ``(doc_id, text_hash, start, end)`` spans that cover exactly the repeated windows."""
    schema = "doc_id long, text_hash long, anchor array<long>, digest array<binary>, start array<int>, end array<int>"
    piece_arrays = workspace.stage(
        map_rows(
            texts.select("key.*", "bytes"),
            partial(_split_into_pieces, search.min_length),
            schema,
        ),
        "pieces",
    )
    all_pieces = piece_arrays.select(
        *_DOC_KEY_COLUMNS, inline(arrays_zip("anchor", "digest", "start", "end"))
    )
    anchor_counts = (
        piece_arrays.select(explode("anchor").alias("anchor")).groupBy("anchor").count()
    )
    anchor_counts = workspace.stage(anchor_counts.filter(col("count") > 1), "anchors")
    # Duplicate input rows produce the same piece, so collapse them into one row with a count.
    pieces = (
        join_with_key_counts(all_pieces, anchor_counts, "anchor", "count", "left_semi")
        .groupBy(*all_pieces.columns)
        .count()
    )
    pieces = workspace.stage(pieces, "shared-pieces")
    workspace.discard(piece_arrays, anchor_counts)

    first_location = F.min(struct(*_DOC_KEY_COLUMNS, "start", "end")).alias("place")
    distinct_pieces = pieces.groupBy("anchor", "digest").agg(
        F.sum("count").alias("copies"), first_location
    )
    distinct_pieces = workspace.stage(
        distinct_pieces.select("anchor", "digest", "copies", "place.*"),
        "distinct-pieces",
    )
    duplicate_digests = distinct_pieces.filter(col("copies") > 1).select(
        "digest", "copies"
    )
    duplicate_spans = join_with_key_counts(
        pieces.drop("anchor", "count"),
        duplicate_digests,
        "digest",
        "copies",
        "left_semi",
    ).drop("digest")

    candidates = workspace.stage(
        _with_bytes(
            workspace,
            texts,
            _filter_candidate_pieces(workspace, distinct_pieces, search.crowd),
        ),
        "contested",
    )
    suffix_spans = _sort_suffixes(candidates.filter("NOT crowded"), search)
    return duplicate_spans.unionByName(suffix_spans).unionByName(
        _find_hot_anchor_repeats(workspace, candidates.filter("crowded"), search)
    )


def _split_into_pieces(length: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each text's pieces as parallel arrays. In a run of identical pieces, extend the second to cover the rest."""
    for doc_id, text_hash, text in rows:
        for chunk_start in range(0, len(text) - length + 1, _WINDOW_BATCH_SIZE):
            chunk = text[chunk_start : chunk_start + _WINDOW_BATCH_SIZE + length - 1]
            starts, anchors = piece_starts(chunk, length)
            ends = np.append(starts[1:] + length - 1, len(chunk))
            digests = [
                xxh3_128_digest(chunk[start:end])
                for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
            ]
            kept_indices = [
                i
                for i, digest in enumerate(digests)
                if i < 2 or not digest == digests[i - 1] == digests[i - 2]
            ]
            spans = (
                chunk_start
                + np.array(
                    [
                        starts[kept_indices],
                        ends[np.array([*kept_indices[1:], len(ends)]) - 1],
                    ]
                )
            ).astype(np.int32)
            yield doc_id, text_hash, anchors[kept_indices], [
                digests[i] for i in kept_indices
            ], *spans


def _filter_candidate_pieces(
    workspace: Workspace, distinct_pieces: DataFrame, hot_threshold: int
) -> DataFrame:
    """Keep pieces whose anchor has multiple distinct pieces, at least one of which is not a known duplicate."""
    anchors = distinct_pieces.groupBy("anchor").agg(
        count("*").alias("kinds"), F.min("copies").alias("fewest")
    )
    anchors = workspace.stage(
        anchors.filter("kinds > 1 AND fewest = 1").drop("fewest"), "contested-anchors"
    )
    return join_with_key_counts(
        distinct_pieces.drop("digest"), anchors, "anchor", "kinds"
    ).withColumn("crowded", col("kinds") > hot_threshold)


def _with_bytes(workspace: Workspace, texts: DataFrame, pieces: DataFrame) -> DataFrame:
    piece = struct(
        "anchor", "start", "end", (col("copies") == 1).alias("single"), "crowded"
    )
    pieces_by_doc = pieces.groupBy(struct(*_DOC_KEY_COLUMNS).alias("key")).agg(
        collect_list(piece).alias("pieces")
    )
    joined_df = texts.dropDuplicates(["key"]).join(
        workspace.stage(pieces_by_doc, "wanted"), "key"
    )
    piece_bytes = col("bytes").substr(col("start") + 1, col("end") - col("start"))
    return joined_df.select("key.*", "bytes", inline("pieces")).withColumn(
        "bytes", piece_bytes
    )


def _sort_suffixes(pieces: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    spark = pieces.sparkSession
    spill_folder = files.qualify_path(spark, new_scratch_path(spark, "tapes"))
    files.make_folder(spark, spill_folder)
    rows = pieces.select("anchor", *_DOC_KEY_COLUMNS, "start", "single", "bytes")
    rows = rows.repartition(shuffle_tasks(spark), "anchor").sortWithinPartitions(
        "anchor"
    )
    find_spans = partial(
        _find_spans_in_batches,
        search,
        bwt.SpillConfig(spill_folder, search.buffer_bytes),
    )
    return map_rows(rows, find_spans, "doc_id long, text_hash long, start int, end int")


def _find_spans_in_batches(
    search: RepeatSearchConfig, storage: bwt.SpillConfig, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for batch in _batch_by_anchor(rows, search.collection_pieces):
        strings, lengths, offsets = _shorten_pieces(
            [row[-1] for row in batch], search.min_length
        )
        first_repeats, last_repeats = bwt.find_repeat_offsets(strings, lengths, storage)
        for row, offset, first, last in zip(
            batch, offsets, first_repeats.tolist(), last_repeats.tolist(), strict=True
        ):
            _, doc_id, text_hash, start, is_unique, _ = row
            if is_unique and first >= 0:
                yield doc_id, text_hash, start + offset + first, start + offset + last + search.min_length


def _shorten_pieces(
    pieces: list[bytes], length: int
) -> tuple[list[bytes], np.ndarray, list[int]]:
    """Return shortened pieces with the same repeats, plus their new window lengths and first-window offsets.

    Sorting time is quadratic in piece length. To reduce it, drop the windows that extend further from
    the anchor than any other piece does, and replace the substring shared by all remaining windows of
    an anchor with a placeholder, delimited by bytes that never occur in UTF-8.
    """
    anchor_length = _anchor_length(length)
    hashes = _substring_hashes(b"".join(pieces), anchor_length)
    start = 0
    contexts_by_anchor = defaultdict(list)
    for index, piece in enumerate(pieces):
        pos = (
            len(piece)
            - anchor_length
            - hashes[start : start + len(piece) - anchor_length + 1][::-1].argmin()
        )
        contexts_by_anchor[piece[pos : pos + anchor_length]].append(
            (index, piece[:pos], piece[pos + anchor_length :])
        )
        start += len(piece)

    strings = [b""] * len(pieces)
    lengths = np.ones(len(pieces), np.int64)
    offsets = [0] * len(pieces)
    for anchor_id, contexts in enumerate(contexts_by_anchor.values()):
        left_limit, right_limit = (
            sorted([0, *(len(context[side]) for context in contexts)])[-2]
            for side in (1, 2)
        )
        trimmed = []
        for index, left, right in contexts:
            offsets[index] = max(0, len(left) - left_limit)
            if (
                min(len(left), left_limit)
                + anchor_length
                + min(len(right), right_limit)
                >= length
            ):
                trimmed.append((index, left[offsets[index] :], right[:right_limit]))
        shared_left = len(
            commonprefix(
                [
                    left[::-1][: length - anchor_length - len(right)]
                    for _, left, right in trimmed
                ]
            )
        )
        shared_right = len(
            commonprefix(
                [
                    right[: length - anchor_length - len(left)]
                    for _, left, right in trimmed
                ]
            )
        )
        placeholder = b"\xfe%x\xfd" % anchor_id
        for index, left, right in trimmed:
            strings[index] = (
                left[: len(left) - shared_left] + placeholder + right[shared_right:]
            )
            lengths[index] = (
                length - shared_left - anchor_length - shared_right + len(placeholder)
            )
    return strings, lengths, offsets


def _batch_by_anchor(rows: Iterator[tuple], batch_size: int) -> Iterator[list[tuple]]:
    """Group rows already sorted by anchor into batches of about ``batch_size``, never splitting an anchor."""
    batch: list[tuple] = []
    for _, pieces in groupby(rows, itemgetter(0)):
        batch.extend(pieces)
        if len(batch) >= batch_size:
            yield batch
            batch = []
    if batch:
        yield batch


def _find_hot_anchor_repeats(
    workspace: Workspace, pieces: DataFrame, search: RepeatSearchConfig
) -> DataFrame:
    """Find repeated windows for hot anchors, which have too many pieces for one batch.

    Windows are grouped by their own digest. Each group then holds only identical windows, so a count is enough.
    """
    length = search.min_length
    pieces = pieces.repartition(
        shuffle_tasks(workspace.spark), *_DOC_KEY_COLUMNS, "start"
    )
    offsets = explode(sequence(lit(0), F.length("bytes") - length)).alias("offset")
    digest = unhex(md5(col("bytes").substr(col("offset") + 1, lit(length)))).alias(
        "digest"
    )
    window_start = (col("start") + col("offset")).alias("at")
    windows = pieces.select("*", offsets).select(
        *_DOC_KEY_COLUMNS, col("start").alias("piece"), "single", window_start, digest
    )
    duplicate_digests = workspace.stage(
        windows.groupBy("digest").count().filter(col("count") > 1), "crowd-windows"
    )
    return (
        join_with_key_counts(
            windows.filter("single"), duplicate_digests, "digest", "count", "left_semi"
        )
        .groupBy(*_DOC_KEY_COLUMNS, "piece")
        .agg(F.min("at").alias("start"), (F.max("at") + length).alias("end"))
        .drop("piece")
    )


def _merged(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given their independently sorted starts and ends."""
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
    )
    return zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
