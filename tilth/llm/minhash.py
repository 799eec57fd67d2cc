"""MinHash document signatures and near-duplicate detection with locality-sensitive hashing (LSH)."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    max_by,
    sequence,
    size,
    struct,
)
from xxhash import xxh3_64_intdigest

from tilth.llm import linking
from tilth.llm.batches import map_texts
from tilth.llm.columns import row_key
from tilth.llm.linking import (
    Similarity,
    TokenSet,
    membership_matrices,
    meets_jaccard_threshold,
)
from tilth.llm.shingles import set_digest, shingle_lists, shingle_sets
from tilth.llm.staging import Workspace, join_with_key_counts

_VALUE_BYTES = 4
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """A family of ``bands * rows`` hash permutations over shingles.

    Texts with Jaccard similarity s share a band with probability 1 - (1 - s^rows)^bands. With the
    defaults, this is 99.995% at s = 0.8.
    """

    similarity: Similarity = Similarity()
    bands: int = 25
    rows: int = 5
    seed: int = 0

    def __post_init__(self):
        if self.bands < 1 or self.rows < 1:
            raise ValueError("bands and rows must be positive")

    @property
    def permutations(self) -> int:
        return self.bands * self.rows

    def fingerprints(self, *texts: Column) -> Column:
        """Return an array with the signature of each full text, using four bytes per permutation.

        Texts with identical shingle sets get the same signature, as do all texts without words,
        including nulls. Duplicate texts within a batch are hashed only once.
        """

        def compute_signatures(*columns: list[bytes]) -> list[list[bytes]]:
            distinct = list(set().union(*columns))
            signatures = dict(
                zip(
                    distinct,
                    map(self.sign, shingle_lists(distinct, self.similarity.width)),
                    strict=True,
                )
            )
            return [
                [signatures[text] for text in row] for row in zip(*columns, strict=True)
            ]

        return map_texts(list(texts), lambda: compute_signatures, "array<binary>")

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity as the fraction of permutations on which two signatures match."""
        width = lit(_VALUE_BYTES)
        starts = sequence(lit(1), lit(self.permutations * _VALUE_BYTES), width)
        matches = F.filter(
            starts, lambda pos: left.substr(pos, width) == right.substr(pos, width)
        )
        return size(matches) / self.permutations

    def sign(self, shingles: np.ndarray) -> bytes:
        """Return a set's signature: its minimum hash under each permutation ``a * x + b mod 2^32``, with ``a`` odd."""
        factors, offsets = self._coefficients
        keys = (shingles >> 32).astype(np.uint32)
        min_hashes = np.full(self.permutations, 2**32 - 1, np.uint32)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            hashes = keys[start : start + _SHINGLE_BATCH_SIZE] * factors
            hashes += offsets
            np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
        return min_hashes.astype(">u4").tobytes()

    def band_keys(self, signature: bytes) -> list[int]:
        step = self.rows * _VALUE_BYTES
        return [
            xxh3_64_intdigest(signature[pos : pos + step], pos) - 2**63
            for pos in range(0, len(signature), step)
        ]

    @cached_property
    def _coefficients(self) -> tuple[np.ndarray, np.ndarray]:
        # Use hashes instead of a random generator so that stored signatures stay valid across NumPy versions.
        hashes = [
            xxh3_64_intdigest(f"{self.seed}:{index}".encode())
            for index in range(2 * self.permutations)
        ]
        factors, offsets = (
            np.array(hashes, np.uint64).astype(np.uint32).reshape(2, -1, 1)
        )
        return factors | 1, offsets


def near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links, leads, key)`` for every row of ``docs``.

    Two rows are linked when their signatures share a band and the exact Jaccard similarity of their
    shingles meets the threshold. Every pair in an LSH bucket is checked, regardless of bucket size.
    See ``jaccard_join`` for the columns and the handling of null ids, empty texts and duplicate rows.
    """
    return _cluster_documents(docs, minhash, linking.link_sets)


def near_duplicate_components(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the same result as ``near_duplicates``, without ``n_links``.

    Skips comparisons between members of a large cluster once they are connected.
    """
    return _cluster_documents(docs, minhash, linking.group_sets).drop("n_links")


def _cluster_documents(
    docs: DataFrame, minhash: MinHash, link_fn: Callable[..., DataFrame]
) -> DataFrame:
    similarity = minhash.similarity
    with Workspace(docs.sparkSession) as work:
        documents = work.stage(_compute_bands(docs, minhash), "documents")
        sets = work.stage(linking.distinct_sets(documents, "bands"), "sets")
        members = sets.select("digest", explode("bands").alias("band"))
        buckets = work.stage(
            members.groupBy("band").count().filter(col("count") > 1), "buckets"
        )
        candidates = join_with_key_counts(members, buckets, "band", "count").groupBy(
            "digest"
        )
        # Use each set's largest bucket as its blocking key, so that the bucket spans few blocks.
        blocking_key = max_by("band", struct("count", "band")).alias("home")
        shared_bands = collect_set(
            struct(col("band").alias("token"), col("count").alias("holders"))
        )
        candidates = work.stage(
            candidates.agg(shared_bands.alias("shared"), blocking_key), "shared-bands"
        )

        shingled = linking.with_shingles(
            work, docs, sets.join(candidates, "digest", "left_semi"), similarity.width
        )
        routed = shingled.join(
            candidates.join(
                sets.select("digest", col("bands").alias("detail")), "digest"
            ),
            "digest",
        )
        common = linking.common_keys(
            col("shared"), col("tokens"), similarity.cell_tokens
        )
        key_cols = {
            "offers": col("shared.token"),
            "seeks": col("shared.token"),
            "common": common,
        }
        routed = work.stage(routed.withColumns(key_cols).drop("shared"), "routed")
        work.discard(shingled)
        linked = link_fn(
            work,
            routed,
            partial(verified_matches, similarity.ratio),
            similarity.cell_tokens,
        )
        linked = linked.join(routed.select("node", "digest"), "node")
        return work.result(
            linking.assign_components(work, documents, sets, linked), "components"
        )


def _compute_bands(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def compute_features(texts: list[bytes]) -> list[tuple]:
        sets = shingle_sets(texts, minhash.similarity.width)
        return [
            (
                set_digest(shingles),
                len(shingles),
                minhash.band_keys(minhash.sign(shingles)),
            )
            for shingles in sets
        ]

    features = map_texts(
        col("text"),
        lambda: compute_features,
        "digest binary, size long, bands array<long>",
    )
    return docs.select(row_key().alias("key"), features.alias("found")).select(
        "key", "found.*"
    )


def verified_matches(
    ratio: Fraction, residents: Sequence[TokenSet], visitors: Sequence[TokenSet]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each build index with the indexes of probe sets that share a band and meet the Jaccard threshold.

    Implements ``linking.CompareFn``, with ``residents`` as the build side and ``visitors`` as the probe side.
    """
    vocabulary, token_ids = np.unique(
        np.concatenate([entry.tokens for entry in residents]), return_inverse=True
    )
    token_ids_by_set = np.split(
        token_ids, np.cumsum([entry.size for entry in residents])[:-1]
    )
    bands = np.stack([entry.detail for entry in visitors])
    sizes = np.array([entry.size for entry in visitors])
    for offset, matrix in membership_matrices(vocabulary, visitors):
        for index, build_set in enumerate(residents):
            candidates = np.flatnonzero(
                (bands[offset : offset + matrix.shape[1]] == build_set.detail).any(
                    axis=1
                )
            )
            if len(candidates):
                overlap = matrix[token_ids_by_set[index]].sum(axis=0, dtype=np.int64)[
                    candidates
                ]
                candidates += offset
                yield index, candidates[
                    meets_jaccard_threshold(
                        overlap, sizes[candidates] + build_set.size, ratio
                    )
                ]
