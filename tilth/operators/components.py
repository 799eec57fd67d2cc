"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tilth.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node of the undirected graph ``edges (a, b)``.

    Each component is identified by one of its nodes. Each iteration merges every node into the
    neighbour with the lowest hash, which shrinks the graph by a constant factor: a chain of n nodes
    takes about log n iterations, whereas label propagation would take n.
    """
    edges = materialize(edges.select("a", "b"), "edges")
    mappings = []
    for seed in count():
        mappings.append(materialize(_find_min_neighbour(edges, seed), "merges"))
        edges = materialize(_contract_edges(edges, mappings[-1]), "edges")
        if edges.isEmpty():
            break

    # Compose the mappings from smallest to largest so that each is joined only once.
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "_final")
        components = mapping.join(final_labels, "component", "left").select(
            "node", coalesce("_final", "component").alias("component")
        )
    return components


def _find_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = least(
        *(struct(xxhash64(lit(seed), name), col(name).alias("node")) for name in "ab")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "_a"), "a")
        .join(mapping.toDF("b", "_b"), "b")
        .filter(col("_a") != col("_b"))
        .select(least("_a", "_b").alias("a"), greatest("_a", "_b").alias("b"))
        .distinct()
    )
