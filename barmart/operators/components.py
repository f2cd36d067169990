"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.runtime import materialize, release_materialized


def connected_components(nodes: DataFrame, edges: DataFrame, key: str) -> DataFrame:
    """Add ``component_id`` (the smallest key in each node's component) and ``component_size``.

    ``nodes`` must have one row per ``key``; ``edges`` links them by ``source`` and ``target``.
    """
    roots = find_component_roots(edges)
    labelled_nodes = materialize(
        replace_with_roots(nodes.withColumn("_root", F.col(key)), "_root", roots)
    )
    release_materialized(roots)
    components = labelled_nodes.groupBy("_root").agg(
        F.min(key).alias("component_id"), F.count("*").alias("component_size")
    )
    # Materialize first: Spark's skew join handling only applies if no aggregation shares the shuffle.
    return labelled_nodes.join(materialize(components), "_root").drop("_root")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to a ``root`` shared by its entire component.

    Each iteration contracts every node into its minimum neighbor under a varying order, until no
    edges remain. This removes a constant fraction of the nodes regardless of graph shape, so even a
    chain converges in O(log n) iterations. The neighbors of high-degree nodes are aggregated, never
    collected into a list.
    """
    mappings = []
    edges = materialize(_prune_redundant_edges(edges))
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_find_min_neighbors(edges, len(mappings))))
        contracted_edges = replace_with_roots(
            replace_with_roots(edges, "source", mappings[-1]), "target", mappings[-1]
        )
        previous_edges = edges
        edges = materialize(_prune_redundant_edges(contracted_edges))
        release_materialized(previous_edges)
    release_materialized(edges)

    roots = mappings.pop()
    for mapping in reversed(mappings):
        previous_roots = roots
        roots = materialize(replace_with_roots(mapping, "root", roots))
        release_materialized(previous_roots, mapping)
    return roots


def replace_with_roots(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmapped nodes unchanged."""
    mapping = roots.select(F.col("node").alias(column), F.col("root").alias("_renamed"))
    return (
        rows.join(mapping, column, "left")
        .withColumn(column, F.coalesce("_renamed", column))
        .select(rows.columns)
    )


def _find_min_neighbors(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to the ``root`` it contracts into: the minimum of itself and its neighbors.

    Each ordering is used for two iterations, the number needed to contract a star graph. The first
    is the natural key order, under which the stars from :func:`build_spanning_edges` need only one
    iteration. Later orderings use seeded hashes.
    """
    seed = iteration // 2
    ranked_endpoints = [
        F.struct(
            (F.xxhash64(endpoint, F.lit(seed)) if seed else F.lit(0)).alias("rank"),
            F.col(endpoint).alias("root"),
        )
        for endpoint in ("source", "target")
    ]
    return (
        edges.select(
            F.explode(F.array("source", "target")).alias("node"), "source", "target"
        )
        .groupBy("node")
        .agg(F.min(F.least(*ranked_endpoints))["root"].alias("root"))
    )


def _prune_redundant_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and reduce each Arrow batch to a spanning forest on the map side."""

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield build_spanning_edges(batch["source"], batch["target"])

    non_loop_edges = edges.filter(F.col("source") != F.col("target")).select(
        "source", "target"
    )
    return non_loop_edges.mapInArrow(prune_partition, non_loop_edges.schema)


def build_spanning_edges(sources: pa.Array, targets: pa.Array) -> pa.RecordBatch:
    """Build a spanning forest that links each node to the smallest node in its component."""
    nodes = pc.unique(pa.concat_arrays([sources, targets])).sort()
    roots = find_local_roots(
        len(nodes), *(pc.index_in(e, nodes).to_numpy() for e in (sources, targets))
    )
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"source": nodes.take(leaves), "target": nodes.take(roots[leaves])}
    )


def find_local_roots(
    node_count: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, using in-memory union-find."""
    roots = np.arange(node_count)
    while (roots[sources] != roots[targets]).any():
        source_roots = roots[sources]
        target_roots = roots[targets]
        np.minimum.at(
            roots,
            np.maximum(source_roots, target_roots),
            np.minimum(source_roots, target_roots),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
