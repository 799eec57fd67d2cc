"""Approximate nearest neighbour search by Euclidean distance, using an LSH Forest.

Based on Bawa, Condie and Ganesan (2005). Each tree is a sorted array of random-hyperplane hashes.
A query starts at its longest matching prefix, then shortens the prefix one bit at a time across all
trees, adding candidates at each step. The search stops once any vector closer than the current k-th
neighbour would have been found with the target probability, so recall does not depend on the
distribution or size of the data.

Vectors are hash-partitioned into shards of bounded size, each with its own forest, and queries into
blocks. Every block is searched against every shard, and Spark merges the results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tilth.llm.batches import map_rows
from tilth.llm.staging import shuffle_tasks

_HASH_BITS = 32
_HASH_BATCH_SIZE = 512


@dataclass(frozen=True)
class ForestSearchConfig:
    """LSH Forest settings. Each of the ``k`` nearest neighbours is found with probability at least ``recall``.

    More ``trees`` use more memory, but let the search stop at longer prefixes, with fewer candidates.
    """

    k: int = 10
    recall: float = 0.93
    trees: int = 128
    shard_vectors: int = 16_384
    block_queries: int = 16_384
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.k, self.trees, self.shard_vectors, self.block_queries) < 1
            or not 0 < self.recall <= 1
        ):
            raise ValueError(
                "counts must be positive, and recall above 0 and at most 1"
            )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    search: ForestSearchConfig = ForestSearchConfig(),
) -> DataFrame:
    """Return each query's approximate nearest neighbours in ``vectors`` as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. ``score`` is the exact
    distance in double precision, ranks start at 1, and ties go to the smaller id. A query never
    matches its own id. Rows with a null id are dropped, as are vectors that are null, all zero or
    contain a null or non-finite value. Only vectors of the same dimension are compared. Duplicate
    rows count once, and an id with several vectors is scored by its minimum distance.
    """
    num_shards = max(1, math.ceil(vectors.count() / search.shard_vectors))
    num_blocks = max(1, math.ceil(queries.count() / search.block_queries))
    index_df = _partition_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    ).withColumn("asks", lit(False))
    query_df = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).withColumn("asks", lit(True))
    partitioned_df = (
        index_df.unionByName(query_df)
        .select(
            "shard",
            "block",
            size("embedding").alias("length"),
            "asks",
            "vec_id",
            "embedding",
        )
        .repartition(shuffle_tasks(vectors.sparkSession), "shard", "block")
        .sortWithinPartitions("shard", "block", "length", "vec_id")
    )
    candidates_df = map_rows(
        partitioned_df,
        partial(_search_cells, search),
        "query_id long, vec_id long, score double",
    )
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        candidates_df.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= search.k)
    )


def _partition_and_replicate(
    rows: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Deduplicate valid rows, assign ``partition_col`` by hash, and replicate them for each ``replica_col`` value."""
    rows = rows.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    # Spark sorts NaN above infinity, so one comparison excludes both.
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = rows.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return (
        valid_df.distinct()
        .withColumn(
            partition_col, pmod(xxhash64("vec_id", "embedding"), lit(num_partitions))
        )
        .withColumn(
            replica_col, explode(sequence(lit(0).cast("long"), lit(num_replicas - 1)))
        )
    )


def _search_cells(
    search: ForestSearchConfig, rows: Iterator[tuple]
) -> Iterator[tuple[int, int, float]]:
    for _, group in groupby(rows, lambda row: row[:3]):
        index_rows, query_rows = [], []
        for *_, is_query, vec_id, vector in group:
            (query_rows if is_query else index_rows).append((vec_id, vector))
        if not index_rows or not query_rows:
            continue
        forest = LSHForest(*map(np.array, zip(*index_rows, strict=True)), search)
        hashes = forest.hash(np.array([vector for _, vector in query_rows]))
        for (query_id, query), query_hashes in zip(query_rows, hashes, strict=True):
            ids, distances, _ = forest.nearest(query_id, query, query_hashes)
            yield from (
                (query_id, *neighbour)
                for neighbour in zip(ids.tolist(), distances.tolist(), strict=True)
            )


class LSHForest:
    """LSH index for one shard. All trees share one sorted array, with each hash prefixed by its tree index."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, search: ForestSearchConfig
    ):
        self._ids = ids
        self._vectors = vectors
        self._search = search
        self._planes = np.random.default_rng(search.seed).standard_normal(
            (vectors.shape[1], search.trees * _HASH_BITS)
        )
        norms = np.linalg.norm(vectors, axis=1)
        self._norm_range = norms.min(), norms.max()
        hashes = self.hash(vectors).T
        order = np.argsort(hashes, axis=1)
        self._strings = np.take_along_axis(hashes, order, axis=1).ravel()
        self._rows = order.astype(np.int32).ravel()

    def hash(self, vectors: np.ndarray) -> np.ndarray:
        """Return the hash of each vector in each tree."""
        batches = np.split(
            vectors, range(_HASH_BATCH_SIZE, len(vectors), _HASH_BATCH_SIZE)
        )
        bits = np.concatenate(
            [np.packbits(batch @ self._planes > 0, axis=1) for batch in batches]
        )
        return bits.view(">u4") + (np.arange(self._search.trees) << _HASH_BITS)

    def nearest(
        self, query_id: int, query: np.ndarray, query_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and distances of the nearest neighbours found, and the number of candidates evaluated."""
        seen = self._ids == query_id
        ids = np.empty(0, np.int64)
        distances = np.empty(0)
        num_evaluated = 0
        low = high = np.searchsorted(self._strings, query_hashes)
        for depth in range(self._longest_match(query_hashes, low), -1, -1):
            suffix_bits = _HASH_BITS - depth
            prefix_start = query_hashes >> suffix_bits << suffix_bits
            next_low, next_high = np.searchsorted(
                self._strings, [prefix_start, prefix_start + (1 << suffix_bits)]
            )
            next_seen = seen.copy()
            next_seen[
                self._rows[
                    _concat_ranges(np.append(next_low, high), np.append(low, next_high))
                ]
            ] = True
            new_indices = np.flatnonzero(next_seen != seen)
            seen = next_seen
            low = next_low
            high = next_high
            num_evaluated = num_evaluated + len(new_indices)
            if len(new_indices):
                ids, distances = self._best(ids, distances, new_indices, query)
            if seen.all() or (
                len(ids) == self._search.k
                and self._sure_enough(query, distances[-1], depth)
            ):
                break
        return ids, distances, num_evaluated

    def _longest_match(
        self, query_hashes: np.ndarray, insertion_points: np.ndarray
    ) -> int:
        """Return the length of the longest prefix match in any tree; it is always next to an insertion point."""
        adjacent_hashes = self._strings.take(
            [insertion_points - 1, insertion_points], mode="clip"
        )
        return max(
            0, _HASH_BITS - int((adjacent_hashes ^ query_hashes).min()).bit_length()
        )

    def _best(
        self,
        ids: np.ndarray,
        distances: np.ndarray,
        new_indices: np.ndarray,
        query: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        differences = self._vectors[new_indices] - query
        new_distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        in_radius = new_distances <= (
            distances[-1] if len(ids) == self._search.k else math.inf
        )
        ids = np.append(ids, self._ids[new_indices[in_radius]])
        distances = np.append(distances, new_distances[in_radius])
        order = np.lexsort((ids, distances))
        order = order[
            np.sort(np.unique(ids[order], return_index=True)[1])[: self._search.k]
        ]
        return ids[order], distances[order]

    def _sure_enough(self, query: np.ndarray, radius: float, depth: int) -> bool:
        """Check whether matching on ``depth`` prefix bits meets the recall target for vectors within ``radius``."""
        with np.errstate(all="ignore"):
            query_norm = np.linalg.norm(query)
            # Within the shard's norm range, this norm maximises the angle to the query at that distance.
            worst_norm = np.clip(
                np.sqrt(max(query_norm**2 - radius**2, 0)), *self._norm_range
            )
            max_angle = np.arccos(
                np.clip(
                    (query_norm**2 + worst_norm**2 - radius**2)
                    / (2 * query_norm * worst_norm),
                    -1,
                    1,
                )
            )
        collision_prob = (1 - max_angle / math.pi) ** depth
        return (1 - collision_prob) ** self._search.trees < 1 - self._search.recall


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, stop)`` into one array."""
    lengths = stops - starts
    return np.repeat(stops - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
