"""Compute the k-core of the review graph by iteratively peeling low-degree nodes.

Each pass sends messages only to the neighbours of newly removed nodes. A chain would lose just one
edge per pass, so every few passes the edges of removed nodes are dropped, and each connected
component of low-degree nodes is peeled to convergence within a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starshelf.graph.edges import as_nodes, messaging
from starshelf.operators.components import connected_components
from starshelf.operators.joins import enrich, lookup_join
from starshelf.sources.scratch import materialize, materialize_with_metrics

PASSES_PER_REPARTITION = 6

_NODE_COLUMNS = ("reviewer_id", "asin")


def dense_core(
    edges: DataFrame,
    min_degree: int = 5,
    passes_per_repartition: int = PASSES_PER_REPARTITION,
) -> DataFrame:
    """Return the k-core: the largest node set where each has at least `min_degree` neighbours in it."""
    active_edges = edges
    while True:
        *node_dfs, converged = _run_peeling_passes(
            active_edges, min_degree, passes_per_repartition
        )
        if converged:
            break
        active_edges = materialize(
            _prune_low_degree_edges(
                _filter_remaining_edges(active_edges, node_dfs), min_degree
            )
        )
    core_nodes = (
        _degrees(edges, key, "degree").join(nodes, key)
        for key, nodes in zip(_NODE_COLUMNS, node_dfs)
    )
    return as_nodes(*core_nodes)


def _degrees(edges: DataFrame, key: str, output_col: str = "core_degree") -> DataFrame:
    return edges.groupBy(key).agg(F.count("*").alias(output_col))


def _run_peeling_passes(
    edges: DataFrame, min_degree: int, max_passes: int
) -> tuple[DataFrame, DataFrame, bool]:
    """Peel up to `max_passes` times; return remaining reviewers, products and a convergence flag."""
    below_min_degree = F.col("core_degree") < min_degree

    def decrement_degrees(
        nodes: DataFrame, key: str, removed_edges: GroupedData
    ) -> DataFrame:
        joined = nodes.join(removed_edges.agg(F.count("*").alias("cut")), key, "left")
        return joined.select(
            key, (F.col("core_degree") - F.zeroifnull("cut")).alias("core_degree")
        )

    reviewers = materialize(_degrees(edges, "reviewer_id"))
    products = _degrees(edges, "asin")
    with messaging(edges) as messages:
        for _ in range(max_passes):
            removed = messages.to_products(reviewers.filter(below_min_degree))
            products = materialize(decrement_degrees(products, "asin", removed))
            removed = messages.to_reviewers(products.filter(below_min_degree))
            reviewers, metrics = materialize_with_metrics(
                decrement_degrees(
                    reviewers.filter(~below_min_degree), "reviewer_id", removed
                ),
                weak=F.count_if(below_min_degree),
            )
            products = products.filter(~below_min_degree)
            if not metrics["weak"]:
                return reviewers, products, True
    return reviewers, products, False


def _filter_remaining_edges(edges: DataFrame, node_dfs: list[DataFrame]) -> DataFrame:
    """Return the edges between remaining nodes, with the degrees of both endpoints."""
    degrees = (
        (nodes.toDF(key, f"{key}_degree"), [key])
        for key, nodes in zip(_NODE_COLUMNS, node_dfs)
    )
    return materialize(enrich(edges, *degrees).dropna())


def _prune_low_degree_edges(edges: DataFrame, min_degree: int) -> DataFrame:
    """Drop edges that cannot be in the k-core even if all high-degree nodes remain."""

    # Edges outside the batch are assumed to remain, so no node of the k-core is ever dropped.
    def peel_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = [
                batch[key].dictionary_encode().indices.to_numpy()
                for key in _NODE_COLUMNS
            ]
            excess_degrees = [
                batch[f"{key}_degree"].to_numpy() - min_degree for key in _NODE_COLUMNS
            ]
            is_removed = np.zeros(len(batch), bool)
            previous_count = -1
            while is_removed.sum() > previous_count:
                previous_count = is_removed.sum()
                for node_ids, excess_degree in zip(
                    endpoints, excess_degrees, strict=True
                ):
                    is_removed |= (
                        np.bincount(node_ids, is_removed)[node_ids] > excess_degree
                    )
            yield batch.select(_NODE_COLUMNS).filter(~is_removed)

    is_low_degree = (
        F.greatest(*(f"{key}_degree" for key in _NODE_COLUMNS)) < 2 * min_degree
    )
    low_degree_edges = edges.filter(is_low_degree).withColumn(
        "node", F.concat(F.lit("r"), "reviewer_id")
    )
    components = connected_components(
        low_degree_edges.select("node", F.concat(F.lit("p"), "asin"))
    )
    partitioned_edges = lookup_join(low_degree_edges, components, ["node"]).hint(
        "rebalance", "root"
    )
    sorted_edges = partitioned_edges.sortWithinPartitions("root", *_NODE_COLUMNS)
    remaining = sorted_edges.mapInArrow(peel_batches, "reviewer_id string, asin string")
    return edges.filter(~is_low_degree).select(*_NODE_COLUMNS).union(remaining)
