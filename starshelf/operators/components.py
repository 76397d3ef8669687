"""Connected components by iterative graph contraction.

Each task finds the components of its local edges and picks a root for each. A node assigned
different roots in different tasks becomes an edge between those roots, producing a much smaller
graph for the next iteration. Roots are chosen by hash, so even a long chain shrinks by a constant
factor at every level.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starshelf.operators.joins import lookup_join
from starshelf.sources.scratch import materialize, materialize_with_metrics

# Limits how many edges a task holds in memory, regardless of partition size.
EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, chunk_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each `node` with its component's `root`, given edges as two same-typed columns."""
    edges = edges.toDF("a", "b")
    has_root_conflict = F.col("root") != F.col("parent")
    levels, fits_one_chunk = [], False
    for level in count():
        # A node has at most one row per chunk, regardless of its degree.
        parent = F.min("root").over(Window.partitionBy("node"))
        roots = _contract_edges(edges, level, chunk_edges, fits_one_chunk).withColumn(
            "parent", parent
        )
        roots, metrics = materialize_with_metrics(
            roots.distinct(), splits=F.count_if(has_root_conflict)
        )
        levels.append(roots.filter(~has_root_conflict).select("node", "root"))
        if not metrics["splits"]:
            break
        edges = (
            roots.filter(has_root_conflict)
            .select("root", "parent")
            .distinct()
            .toDF("a", "b")
        )
        fits_one_chunk = metrics["splits"] <= chunk_edges

    labels = levels.pop()
    for level_labels in reversed(levels):
        joined = lookup_join(level_labels, labels.toDF("root", "top"), ["root"], "left")
        labels = joined.select("node", F.coalesce("top", "root").alias("root"))
    return labels


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Return each `node` with the `smallest` node in its connected component."""
    labels = materialize(connected_components(edges))
    min_nodes = labels.groupBy("root").agg(F.min("node").alias("smallest"))
    return lookup_join(labels, min_nodes, ["root"]).select("node", "smallest")


def _contract_edges(
    edges: DataFrame, seed: int, chunk_edges: int, fits_one_chunk: bool
) -> DataFrame:
    """Return one (`node`, `root`) row for each chunk of edges that a node appears in."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def contract_chunk(chunk: pa.Table) -> list[pa.RecordBatch]:
        endpoints = pa.chunked_array(
            chunk["a"].chunks + chunk["b"].chunks
        ).combine_chunks()
        encoded = endpoints.dictionary_encode()
        codes = encoded.indices.to_numpy()
        hashes = np.empty(len(encoded.dictionary), np.int64)
        hashes[codes] = np.concatenate(
            [chunk["hash_a"].to_numpy(), chunk["hash_b"].to_numpy()]
        )
        hash_order = np.argsort(hashes)
        nodes = encoded.dictionary.take(hash_order)

        a, b = np.split(np.argsort(hash_order)[codes], 2)
        root = np.arange(len(nodes))
        while (unmerged := a != b).any():
            a, b = a[unmerged], b[unmerged]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(root, root[root]):
                root = root[root]
            a, b = root[a], root[b]
        return pa.table({"node": nodes, "root": nodes.take(root)}).to_batches()

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= chunk_edges:
                yield from contract_chunk(pa.Table.from_batches(buffer))
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield from contract_chunk(pa.Table.from_batches(buffer))

    hashed = edges.withColumns(
        {f"hash_{endpoint}": F.xxhash64(endpoint, F.lit(seed)) for endpoint in "ab"}
    )
    # Co-locate each node with the neighbours that could be its root. Rebalancing splits hot nodes.
    keyed = hashed.withColumn("owner", F.greatest("hash_a", "hash_b"))
    partitioned = (
        keyed.repartition(1) if fits_one_chunk else keyed.hint("rebalance", "owner")
    )
    # A total order keeps chunk boundaries and roots deterministic across task retries.
    ordered = partitioned.sortWithinPartitions("owner", "hash_a", "hash_b")
    node_type = edges.dtypes[0][1]
    return ordered.mapInArrow(contract_partition, f"node {node_type}, root {node_type}")
