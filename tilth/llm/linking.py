"""Cluster similar documents from their candidate keys without materializing candidate pairs.

Documents with identical shingle sets are deduplicated into one set. On the build side (``resident``),
each set is assigned to one size-bounded block of likely matches and indexed under its ``offers`` keys.
On the probe side (``visitor``), it is sent to every block that indexes one of its ``seeks`` keys, so it
is shuffled once per block rather than once per match. A block with many probes is replicated across
several salted *cells*. A task compares the build and probe sides of a cell, and returns only link
counts and a spanning forest.

When link counts are not needed, a few rounds of random comparisons first pre-cluster large groups of
near duplicates (``family``), and members of the same cluster skip probing each other.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from tilth.llm.batches import map_rows, map_texts
from tilth.llm.columns import row_key
from tilth.llm.shingles import shingle_sets
from tilth.llm.staging import (
    Workspace,
    join_with_key_counts,
    join_narrow_lookup,
    shuffle_tasks,
)
from tilth.operators.components import connected_components
from tilth.scratch import scratch_scope

# Fixed overhead added to each set's token count, which also bounds the number of sets in a cell.
_SET_OVERHEAD = 256
_MATRIX_ENTRIES = 1 << 22
_ROUTING_KEY_COUNT = 3


@dataclass(frozen=True)
class Similarity:
    """Documents link when their sets of ``width``-word shingles have a Jaccard similarity of ``threshold`` or more.

    ``cell_tokens`` is the approximate token limit for each side of a comparison. It never affects results.
    """

    width: int = 5
    threshold: float = 0.8
    cell_tokens: int = 1 << 17

    def __post_init__(self):
        if self.width < 1 or self.cell_tokens < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "width and cell_tokens must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that borderline pairs are compared with exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10_000)


class TokenSet(NamedTuple):
    """A distinct set of ``size`` shingles. The comparison function defines what ``tokens`` and ``detail`` hold."""

    size: int
    node: int
    copies: int
    tokens: np.ndarray
    detail: np.ndarray


# Takes build-side and probe-side sets, and yields a build index with the indexes of its matching probe sets.
CompareFn = Callable[
    [Sequence[TokenSet], Sequence[TokenSet]], Iterable[tuple[int, np.ndarray]]
]


def distinct_sets(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate ``documents (key, digest, size)`` by shingle set, dropping the empty set.

    Returns ``(digest, size, *extra_cols, copies, leader)``, where ``leader`` identifies the representative document.
    """
    return (
        documents.filter(col("size") > 0)
        .groupBy("digest", "size", *extra_cols)
        .agg(
            count("*").alias("copies"),
            F.min(_representative_sort_key()).alias("leader"),
        )
    )


def with_shingles(
    work: Workspace, docs: DataFrame, sets: DataFrame, width: int
) -> DataFrame:
    """Stage ``(node, digest, size, copies, tokens)`` for ``distinct_sets`` rows by shingling their representatives."""
    candidates = work.stage(
        sets.select("leader.key", "digest", "size", "copies"), "candidates"
    )
    texts = join_narrow_lookup(
        docs.select(row_key().alias("key"), "text"), candidates, "key"
    ).dropDuplicates(["digest"])
    tokens = map_texts(
        col("text"), lambda: partial(shingle_sets, width=width), "array<long>"
    )
    shingled = texts.select("digest", "size", "copies", tokens.alias("tokens"))
    return work.stage(
        shingled.withColumn("node", monotonically_increasing_id()), "shingles"
    )


def link_sets(
    work: Workspace, sets: DataFrame, compare: CompareFn, cell_tokens: int
) -> DataFrame:
    """Return ``(node, group, links)`` for each linked set; ``links`` counts the documents in its matching sets.

    ``sets`` is a staged table with the fields of ``TokenSet``, index keys ``offers``, probe keys ``seeks``,
    and a blocking key ``home`` that similar sets tend to share. For each similar pair, the set that sorts
    later by size and node must probe a key under which the earlier set is indexed.
    """
    routes = sets.withColumns(
        {"load": _estimate_load(), "family": lit(None).cast("long")}
    )
    return _merge_forests(
        work,
        _build_cell_forests(sets, _assign_cells(work, routes, cell_tokens), compare),
    )


def group_sets(
    work: Workspace, sets: DataFrame, compare: CompareFn, cell_tokens: int
) -> DataFrame:
    """Return the same groups as ``link_sets``, in linear time for densely connected clusters.

    ``sets`` also needs a ``common`` column from ``common_keys``, which only affects pre-clustering.
    ``links`` is positive for every linked set, but is not an exact count.
    """
    candidates = sets.select(
        "node", _estimate_load(), posexplode(_min_common_keys()).alias("turn", "block")
    )
    skewed_blocks = _find_skewed_keys(work, candidates, "block", cell_tokens)
    if skewed_blocks.isEmpty():
        return link_sets(work, sets, compare, cell_tokens)
    assignments = join_narrow_lookup(
        candidates, skewed_blocks, "block", "left"
    ).withColumns(
        {
            "lane": pmod(xxhash64("turn", "node"), _parts()),
            "resident": lit(True),
            "visitor": lit(True),
        }
    )
    initial_groups = _merge_forests(
        work, _build_cell_forests(sets, assignments, compare)
    )
    routes = sets.select("node", _estimate_load(), "home", "offers", "seeks")
    routes = work.stage(routes.join(initial_groups, "node", "left"), "routes")

    # Small clusters keep their blocking keys: a new key for each would only add more blocks to probe.
    grouped = routes.filter(isnotnull("group"))
    cluster_id = when(isnotnull("ways"), col("group"))
    rerouted = join_narrow_lookup(
        routes, _find_skewed_keys(work, grouped, "group", cell_tokens), "group", "left"
    )
    rerouted = rerouted.withColumns(
        {"family": cluster_id, "home": coalesce(cluster_id, "home")}
    ).drop("ways")
    forests = _build_cell_forests(
        sets, _assign_cells(work, rerouted, cell_tokens), compare
    )
    return _merge_forests(
        work,
        forests.unionByName(
            grouped.select("node", col("group").alias("root"), "links")
        ),
    )


def common_keys(shared: Column, tokens: Column, cell_tokens: int) -> Column:
    """Return the keys in ``shared (token, holders)`` whose sets would overflow a cell if all were this set's size."""
    return F.filter(
        shared, lambda entry: entry["holders"] * _estimate_load(tokens) > cell_tokens
    )["token"]


def assign_components(
    work: Workspace, documents: DataFrame, sets: DataFrame, linked: DataFrame
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links, leads, key)`` for each of ``documents (key, digest, size)``.

    ``sets`` holds their ``distinct_sets``, and ``linked (digest, group, links)`` the sets with at least one match.
    """
    linked = work.stage(
        linked.join(sets.select("digest", "leader"), "digest"), "linked"
    )
    groups = linked.groupBy("group").agg(
        F.min("leader").alias("first"), count("*").alias("sets")
    )
    linked = join_with_key_counts(
        linked.drop("leader"), work.stage(groups, "leaders"), "group", "sets"
    )
    labels = sets.join(linked, "digest", "left").select(
        "digest",
        "copies",
        coalesce("first", "leader")["key"].alias("first"),
        (zeroifnull("links") + col("copies") - 1).alias("links"),
    )
    labels = work.stage(labels.filter(col("links") > 0), "classes")
    representative_key = coalesce("first", "key")
    return join_with_key_counts(
        documents.select("key", "digest", "size"), labels, "digest", "copies", "left"
    ).select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        representative_key["doc_id"].alias("component_id"),
        zeroifnull("links").alias("n_links"),
        (representative_key == col("key")).alias("leads"),
        "key",
    )


def keep_representatives(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the row of ``docs`` with the smallest id (nulls last) in each component from ``assign_components``."""
    rows = docs.select(row_key().alias("key"), struct("*").alias("row"))
    distinct = rows.groupBy("key").agg(
        min_by("row", to_json(col("row").dropFields("text"))).alias("row")
    )
    return distinct.join(
        components.filter("leads").select("key").distinct(), "key", "left_semi"
    ).select("row.*")


def membership_matrices(
    vocabulary: np.ndarray, sets: Sequence[TokenSet]
) -> Iterator[tuple[int, np.ndarray]]:
    """Encode ``sets`` as size-bounded binary membership matrices over a sorted ``vocabulary``.

    Yields the index of each batch's first set and its matrix, with a row per token and a column per set.
    """
    batch_size = max(1, _MATRIX_ENTRIES // len(vocabulary))
    for offset in range(0, len(sets), batch_size):
        batch = [entry.tokens for entry in sets[offset : offset + batch_size]]
        tokens = np.concatenate(batch)
        set_idx = np.repeat(
            np.arange(len(batch)), [len(set_tokens) for set_tokens in batch]
        )
        token_idx = np.minimum(np.searchsorted(vocabulary, tokens), len(vocabulary) - 1)
        in_vocabulary = vocabulary[token_idx] == tokens
        matrix = np.zeros((len(vocabulary), len(batch)), np.uint8)
        matrix[token_idx[in_vocabulary], set_idx[in_vocabulary]] = 1
        yield offset, matrix


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, ratio: Fraction
) -> np.ndarray:
    return overlap * ratio.denominator >= (size_sum - overlap) * ratio.numerator


def _representative_sort_key() -> Column:
    return struct(col("key.doc_id").isNull().alias("unnamed"), "key")


def _estimate_load(tokens: Column | str = "tokens") -> Column:
    return (F.size(tokens) + _SET_OVERHEAD).alias("load")


def _min_common_keys() -> Column:
    """Return a set's smallest ``common`` keys, repeated if there are too few. Similar sets tend to share them."""
    min_keys = F.slice(sort_array("common"), 1, _ROUTING_KEY_COUNT)
    return F.slice(
        flatten(array_repeat(min_keys, _ROUTING_KEY_COUNT)), 1, _ROUTING_KEY_COUNT
    )


def _find_skewed_keys(
    work: Workspace, rows: DataFrame, key: str, cell_tokens: int
) -> DataFrame:
    """Return the keys whose total load exceeds one cell, with the number of splits each needs in ``ways``."""
    split_counts = rows.groupBy(key).agg(
        ceil(F.sum("load") / cell_tokens).alias("ways")
    )
    return work.stage(split_counts.filter(col("ways") > 1), f"{key}-ways")


def _parts() -> Column:
    return coalesce("ways", lit(1))


def _assign_cells(work: Workspace, routes: DataFrame, cell_tokens: int) -> DataFrame:
    """Assign each set to the build or probe side of its cells, as ``(node, block, lane, resident, visitor)``."""
    build_df = routes.filter(F.size("offers") > 0).select(
        "node", "home", "family", "load", "offers"
    )
    build_df = join_narrow_lookup(
        build_df, _find_skewed_keys(work, build_df, "home", cell_tokens), "home", "left"
    )
    build_df = build_df.withColumn(
        "block", xxhash64("home", pmod(xxhash64("node"), _parts()))
    )
    probe_df = work.stage(_find_probe_blocks(work, routes, build_df), "visits")

    combined = build_df.select(
        "node", "block", lit(True).alias("resident")
    ).unionByName(probe_df.select("node", "block", lit(False).alias("resident")))
    probe_salt = array(pmod(xxhash64("block", "node"), _parts()))
    salts = when(col("resident"), sequence(lit(0), _parts() - 1)).otherwise(probe_salt)
    assignments = join_narrow_lookup(
        combined,
        _find_skewed_keys(work, probe_df, "block", cell_tokens),
        "block",
        "left",
    )
    return assignments.withColumn("lane", explode(salts)).withColumn(
        "visitor", ~col("resident")
    )


def _find_probe_blocks(
    work: Workspace, routes: DataFrame, build_df: DataFrame
) -> DataFrame:
    """Return ``(node, load, block)`` for each block that indexes one of a set's probe keys.

    Members of the largest cluster indexed under a key do not probe each other on that key.
    """
    postings = build_df.select(
        explode("offers").alias("sought"),
        struct("block", "family").alias("offer"),
        when(isnotnull("family"), _parts()).alias("family_blocks"),
    )
    probes = routes.select("node", "load", "family", explode("seeks").alias("sought"))
    other_blocks = F.filter(
        "offers", lambda posting: ~posting["family"].eqNullSafe(col("largest"))
    )["block"]
    inverted_index = (
        postings.unionByName(probes.select("sought"), allowMissingColumns=True)
        .groupBy("sought")
        .agg(
            collect_set("offer").alias("offers"),
            max_by("offer.family", "family_blocks").alias("largest"),
            count_if(isnull("offer")).alias("seekers"),
        )
        .select(
            "sought",
            "seekers",
            "largest",
            col("offers.block").alias("all"),
            other_blocks.alias("elsewhere"),
        )
    )
    blocks = when(col("family") == col("largest"), col("elsewhere")).otherwise(
        col("all")
    )
    return (
        join_with_key_counts(
            probes, work.stage(inverted_index, "directory"), "sought", "seekers"
        )
        .groupBy("node", "load")
        .agg(array_distinct(flatten(collect_set(blocks))).alias("blocks"))
        .select("node", "load", explode("blocks").alias("block"))
    )


def _build_cell_forests(
    sets: DataFrame, routes: DataFrame, compare: CompareFn
) -> DataFrame:
    """Return ``(node, root, links)`` for each cell in which a set has a match."""
    routes = routes.groupBy("node").agg(
        collect_set(struct("block", "lane", "resident", "visitor")).alias("seats")
    )
    rows = sets.join(routes, "node").select(inline("seats"), *TokenSet._fields)
    cells = rows.repartition(shuffle_tasks(sets.sparkSession), "block", "lane")
    cells = cells.sortWithinPartitions("block", "lane", "size", "node")
    return map_rows(
        cells, partial(_link_cells, compare), "node long, root long, links long"
    )


def _merge_forests(work: Workspace, forests: DataFrame) -> DataFrame:
    """Merge per-cell spanning trees that share a node, returning ``(node, group, links)``."""
    linked = forests.groupBy("node").agg(
        collect_set("root").alias("roots"), F.sum("links").alias("links")
    )
    linked = work.stage(linked.withColumn("root", array_min("roots")), "forests")

    # Only nodes with different roots in different cells produce edges between trees.
    edges = (
        linked.select(col("root").alias("a"), explode("roots").alias("b"))
        .filter("a != b")
        .distinct()
    )
    with scratch_scope():
        merged = work.stage(
            connected_components(edges).toDF("root", "merged"), "groups"
        )
    grouped = join_narrow_lookup(linked.drop("roots"), merged, "root", "left")
    return grouped.select("node", coalesce("merged", "root").alias("group"), "links")


def _link_cells(
    compare: CompareFn, rows: Iterator[tuple]
) -> Iterator[tuple[int, int, int]]:
    for _, cell in groupby(rows, lambda row: row[:2]):
        entries = [
            (is_build, is_probe, TokenSet(*fields))
            for _, _, is_build, is_probe, *fields in cell
        ]
        build_sets = [entry for is_build, _, entry in entries if is_build]
        probe_sets = [entry for _, is_probe, entry in entries if is_probe]
        if build_sets and probe_sets and build_sets[0][:2] < probe_sets[-1][:2]:
            yield from _spanning_forest(
                build_sets, probe_sets, compare(build_sets, probe_sets)
            )


def _spanning_forest(
    build_sets: list[TokenSet],
    probe_sets: list[TokenSet],
    matches: Iterable[tuple[int, np.ndarray]],
) -> Iterator[tuple[int, int, int]]:
    """Return ``(node, root, links)`` for the linked sets of a cell.

    Each pair is counted in the block of the set that sorts first by size and node.
    """
    sizes, nodes, copies = np.array([entry[:3] for entry in probe_sets + build_sets]).T
    node_ids, node_idx = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(node_ids))
    links = np.zeros(len(node_ids), np.int64)
    for build_idx, hits in matches:
        pos = len(probe_sets) + build_idx
        later_hits = hits[
            (sizes[hits] > sizes[pos])
            | ((sizes[hits] == sizes[pos]) & (nodes[hits] > nodes[pos]))
        ]
        if len(later_hits):
            links[node_idx[later_hits]] += copies[pos]
            links[node_idx[pos]] += copies[later_hits].sum()
            merge_mask = np.zeros(len(node_ids), bool)
            merge_mask[roots[node_idx[later_hits]]] = merge_mask[
                roots[node_idx[pos]]
            ] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    linked = links > 0
    return zip(
        node_ids[linked].tolist(),
        node_ids[roots[linked]].tolist(),
        links[linked].tolist(),
        strict=True,
    )
