"""Connected components and PageRank centrality of the review graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.graph.edges import as_nodes, messaging
from starshelf.operators.components import connected_components
from starshelf.operators.joins import lookup_join
from starshelf.sources.scratch import materialize

# Truncate lineage after this many passes over the edges to bound plan size and recovery cost.
PASSES_PER_CHECKPOINT = 4


def graph_components(edges: DataFrame) -> DataFrame:
    """Return every node with its component's id (the lowest ASIN in it) and size."""
    # The type prefix prevents collisions between a reviewer and a product with the same id.
    typed_edges = edges.select(
        F.concat(F.lit("r"), "reviewer_id"), F.concat(F.lit("p"), "asin")
    )
    nodes = connected_components(typed_edges).select(
        F.when(F.col("node").startswith("p"), "product")
        .otherwise("reviewer")
        .alias("node_type"),
        F.substr("node", F.lit(2)).alias("node_id"),
        "root",
    )
    nodes = materialize(nodes)
    is_product = F.col("node_type") == "product"
    components = nodes.groupBy("root").agg(
        F.min(F.when(is_product, F.col("node_id"))).alias("component"),
        F.count_if(~is_product).alias("component_reviewers"),
        F.count_if(is_product).alias("component_products"),
    )
    return lookup_join(nodes, components, ["root"]).drop("root")


def influence(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return every node's degree and PageRank `score` after `iterations`, starting from 1.

    The graph is bipartite, so one side's scores depend only on the other side's scores from the
    previous iteration. Each pass sends two consecutive iterations' scores in one direction and
    advances both, which takes about half as many edge traversals as updating all nodes each time.
    """

    def aggregate_score(score_col: str) -> Column:
        return (1 - damping) + damping * F.sum(F.col(score_col) / F.col("degree"))

    degree = F.count("*").alias("degree")
    with messaging(edges) as messages:
        initial_score = F.lit(1.0)
        current_side = edges.groupBy("reviewer_id").agg(
            degree, initial_score.alias("next_score")
        )
        for step in range(iterations + 1):
            send = messages.to_reviewers if step % 2 else messages.to_products
            score = aggregate_score("score") if step else initial_score
            previous_side = current_side
            current_side = send(current_side).agg(
                degree,
                score.alias("score"),
                aggregate_score("next_score").alias("next_score"),
            )
            if step >= iterations - 1 or (step + 1) % PASSES_PER_CHECKPOINT == 0:
                current_side = materialize(current_side)
    scores = current_side.drop("next_score")
    other_scores = previous_side.drop("score").withColumnRenamed("next_score", "score")
    return (
        as_nodes(scores, other_scores)
        if iterations % 2
        else as_nodes(other_scores, scores)
    )
