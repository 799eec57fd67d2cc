"""An exact Jaccard self-join of documents on word shingles, using prefix trees.

1. Documents with too many unique shingles to match any other document are pruned.
2. The remaining shingles are ordered globally by frequency. Shingles that occur in exactly the
   same sets are merged into one weighted token.
3. Two matching sets share one of their rarest tokens, which routes them to the same ``linking`` cell.
4. Each cell stores its indexed sets (``residents``) in a trie, most frequent token first. All probe
   sets (``visitors``) traverse it together: the overlap along a shared path is computed once, and a
   probe is pruned from a subtree as soon as the remaining tokens cannot reach the threshold.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from tilth.llm import linking
from tilth.llm.batches import map_texts
from tilth.llm.columns import row_key, exclusive_prefix_sums
from tilth.llm.linking import (
    Similarity,
    TokenSet,
    membership_matrices,
    meets_jaccard_threshold,
)
from tilth.llm.shingles import set_digest, shingle_sets
from tilth.llm.staging import Workspace, join_with_key_counts

# The sampled fraction of the hash range, as a multiple of the fraction of shingles a matching set may lack.
_PROBE_MARGIN = Fraction(7, 5)


def jaccard_join(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links, leads, key)`` for every row of ``docs``.

    ``component_id`` is the smallest id in the connected component, ``leads`` flags the row with that id,
    and ``n_links`` counts the other directly linked rows. Null text or text without words matches
    nothing. Duplicate rows are linked like any other exact duplicates. Rows with a null id are included,
    but ``component_id`` is null only if every id in the component is. Other input columns are ignored.

    Exact duplicates cost nothing extra. Counting the links among g distinct near-duplicates takes about
    g * g comparisons, distributed over cells of bounded size. ``jaccard_components`` avoids this cost.
    """
    return _cluster_documents(docs, similarity, linking.link_sets)


def jaccard_components(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the same result as ``jaccard_join``, without ``n_links``.

    Sets that are already connected are not compared, so the cost is linear in cluster size when
    most of the near-duplicates in a cluster match each other.
    """
    return _cluster_documents(docs, similarity, linking.group_sets).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row, with all its columns, from each of the ``jaccard_components``. Duplicate rows are kept once."""
    return linking.keep_representatives(docs, jaccard_components(docs, similarity))


def _cluster_documents(
    docs: DataFrame, similarity: Similarity, link_fn: Callable[..., DataFrame]
) -> DataFrame:
    with Workspace(docs.sparkSession) as work:
        documents = work.stage(_summarize_documents(docs, similarity), "documents")
        sets = work.stage(linking.distinct_sets(documents), "sets")
        shingled = linking.with_shingles(
            work,
            docs,
            _filter_candidate_sets(documents, sets, similarity.ratio),
            similarity.width,
        )
        ordered = work.stage(
            _with_routing_keys(_ordered_sets(work, shingled), similarity), "ordered"
        )
        linked = link_fn(
            work,
            ordered,
            partial(trie_matches, similarity.ratio),
            similarity.cell_tokens,
        )
        linked = linked.join(shingled.select("node", "digest"), "node")
        return work.result(
            linking.assign_components(work, documents, sets, linked), "components"
        )


def _summarize_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``(key, digest, size, probed)``, where ``probed`` holds the shingles at the low end of the hash range."""
    cutoff = int(min(1, _PROBE_MARGIN * (1 - similarity.ratio)) * (2**64 - 1)) - 2**63

    def summarize(texts: list[bytes]) -> list[tuple]:
        sets = shingle_sets(texts, similarity.width)
        return [
            (set_digest(hashes), len(hashes), hashes[: np.searchsorted(hashes, cutoff)])
            for hashes in sets
        ]

    summary = map_texts(
        col("text"), lambda: summarize, "digest binary, size long, probed array<long>"
    )
    return docs.select(row_key().alias("key"), summary.alias("found")).select(
        "key", "found.*"
    )


def _filter_candidate_sets(
    documents: DataFrame, sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Drop the sets that provably have no match.

    A set shares at least ``ratio`` of its shingles with any match. It therefore has none if its
    sampled shingles that occur in no other document already exceed ``1 - ratio`` of its size.
    """
    by_shingle = documents.select(
        "key.doc_id", explode("probed").alias("shingle")
    ).groupBy("shingle")
    singletons = by_shingle.agg(
        count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    ).filter("holders = 1")
    # Counting by id keeps the shuffled rows narrow, but means that rows sharing an id cannot be pruned.
    doc_sizes = documents.select("key.doc_id", lit(1).alias("rows"), "size")
    pruned_docs = (
        singletons.select("doc_id", "holders")
        .unionByName(doc_sizes, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.sum("holders").alias("own"),
            F.sum("rows").alias("rows"),
            F.max("size").alias("all"),
        )
        .filter(col("rows") == 1)
        .filter(
            (col("all") - col("own")) * ratio.denominator < col("all") * ratio.numerator
        )
    )
    return sets.join(
        pruned_docs, col("leader.key.doc_id") == col("doc_id"), "left_anti"
    )


def _ordered_sets(work: Workspace, shingled: DataFrame) -> DataFrame:
    """Return ``(node, size, copies, home, ranked)`` for each set that has shared tokens.

    ``ranked`` lists those tokens as ``(holders, token, weight)``, most frequent first.
    """
    postings = shingled.select("node", explode("tokens").alias("shingle"))
    # A 128-bit signature of the sets containing a shingle. The smallest shingle represents all with that signature.
    signature_cols = [
        bit_xor(xxhash64(lit(half), "node")).alias(half) for half in ("high", "low")
    ]
    tokens = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"), *signature_cols)
        .filter(col("holders") > 1)
        .groupBy("holders", "high", "low")
        .agg(F.min("shingle").alias("shingle"), count("*").alias("weight"))
        .select("shingle", "holders", "weight")
    )
    ranked = sort_array(
        collect_list(struct("holders", col("shingle").alias("token"), "weight")),
        asc=False,
    )
    return (
        join_with_key_counts(
            postings, work.stage(tokens, "tokens"), "shingle", "holders"
        )
        .groupBy("node")
        .agg(ranked.alias("ranked"), F.min("shingle").alias("home"))
        .join(shingled.select("node", "size", "copies"), "node")
    )


def _with_routing_keys(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Convert ``sets`` to the ``linking`` input schema, with token weights and frequencies in ``detail``."""
    ratio = similarity.ratio

    def prefix_tokens(overlap_ratio: Fraction) -> Column:
        """Return the tokens that can be the rarest in an overlap of ``overlap_ratio`` times the set's size."""
        bound = col("size") * overlap_ratio.numerator
        return F.filter(
            col("ranked.token"),
            lambda _, i: col("so_far")[i] * overlap_ratio.denominator >= bound,
        )

    cumulative_weights = zip_with(
        exclusive_prefix_sums(col("ranked.weight")), "ranked.weight", lambda x, y: x + y
    )
    return (
        sets.select("*", explode(array(cumulative_weights)).alias("so_far"))
        .select(
            *("node", "size", "copies", "home"),
            col("ranked.token").alias("tokens"),
            concat("ranked.weight", "ranked.holders").alias("detail"),
            # Matching a set of equal or greater size requires this higher overlap ratio.
            prefix_tokens(2 * ratio / (1 + ratio)).alias("offers"),
            prefix_tokens(ratio).alias("seeks"),
            linking.common_keys(
                col("ranked"), col("ranked"), similarity.cell_tokens
            ).alias("common"),
        )
        .filter(size("seeks") > 0)
    )


@dataclass
class TrieNode:
    """A node of a path-compressed trie, where ``edge`` holds the tokens leading from its parent.

    The sets in its subtree have at least ``least_size`` shingles, with at most ``most_left`` below this node.
    """

    edge: np.ndarray
    least_size: int
    most_left: int
    ends: list[int]
    children: list["TrieNode"] = field(default_factory=list)


def build_trie(
    paths: list[list[int]], sizes: Sequence[int], weights: np.ndarray
) -> TrieNode:
    """Build a trie from ``paths``, which are ascending lists of indexes into ``weights``."""
    totals = [int(weights[path].sum()) for path in paths]
    roots: list[TrieNode] = []
    stack = [(roots, sorted(range(len(paths)), key=paths.__getitem__), 0, 0)]
    while stack:
        siblings, members, depth, prefix_weight = stack.pop()
        first = paths[members[0]]
        last = paths[members[-1]]
        prefix_len = len(first) if first is last else depth
        while prefix_len < len(first) and first[prefix_len] == last[prefix_len]:
            prefix_len += 1
        edge = np.array(first[depth:prefix_len], np.intp)
        prefix_weight += int(weights[edge].sum())
        terminals = [member for member in members if len(paths[member]) == prefix_len]
        node = TrieNode(
            edge,
            min(sizes[m] for m in members),
            max(totals[m] for m in members) - prefix_weight,
            terminals,
        )
        siblings.append(node)
        for _, branch in groupby(
            members[len(terminals) :], lambda member, pos=prefix_len: paths[member][pos]
        ):
            stack.append((node.children, list(branch), prefix_len, prefix_weight))
    return roots[0]


def trie_matches(
    ratio: Fraction, residents: Sequence[TokenSet], visitors: Sequence[TokenSet]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield indexes into ``residents``, each with the indexes of its matching ``visitors``.

    A match has a Jaccard similarity of at least ``ratio``. With ``ratio`` bound, this is a ``linking.CompareFn``.
    """
    tokens = np.concatenate([entry.tokens for entry in residents])
    vocabulary, first_indexes = np.unique(tokens, return_index=True)
    weights, frequencies = np.hstack(
        [entry.detail.reshape(2, -1) for entry in residents]
    )[:, first_indexes]
    order = np.lexsort((vocabulary, frequencies))[::-1]
    weights = weights[order].astype(np.int32)
    ranks = np.argsort(order)
    paths = [
        ranks[np.searchsorted(vocabulary, entry.tokens)].tolist() for entry in residents
    ]
    sizes = [entry.size for entry in residents]
    root = build_trie(paths, sizes, weights)

    probe_sizes = np.array([entry.size for entry in visitors])
    for offset, matrix in membership_matrices(vocabulary, visitors):
        probe_weights = matrix[order] * weights[:, None]
        for set_idx, matches in _traverse_trie(
            root, sizes, probe_weights, probe_sizes[offset:], ratio
        ):
            yield set_idx, offset + matches


def _traverse_trie(
    root: TrieNode,
    sizes: Sequence[int],
    probe_weights: np.ndarray,
    probe_sizes: np.ndarray,
    ratio: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Traverse the trie, pruning probe sets that can no longer reach the threshold.

    ``probe_weights[token, probe]`` is the token's weight, or 0 if the probe set lacks it.
    """
    cum_weights = np.cumsum(probe_weights, axis=0, dtype=np.int32)
    stack = [
        (
            root,
            np.arange(probe_weights.shape[1]),
            np.zeros(probe_weights.shape[1], np.int64),
        )
    ]
    while stack:
        node, active, overlap = stack.pop()
        if len(node.edge):
            overlap = overlap + probe_weights[node.edge].take(active, axis=1).sum(
                axis=0
            )
            remaining = np.minimum(
                cum_weights[-1, active] - cum_weights[node.edge[-1], active],
                node.most_left,
            )
            can_match = meets_jaccard_threshold(
                overlap + remaining, probe_sizes[active] + node.least_size, ratio
            )
            active, overlap = active[can_match], overlap[can_match]
        if len(active):
            for set_idx in node.ends:
                yield set_idx, active[
                    meets_jaccard_threshold(
                        overlap, probe_sizes[active] + sizes[set_idx], ratio
                    )
                ]
            stack.extend((child, active, overlap) for child in node.children)
