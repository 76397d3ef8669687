"""Topologically sort tool calls so that each comes after the calls whose results it uses.

A call keeps its log position unless it depends on a later call. It then moves directly after that
call, which may move its own dependents in turn. Each pass propagates only the positions that changed
in the previous one, so an already sorted log takes one pass, however long its dependency chains are.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.operators.joins import lookup_join
from starshelf.sources.scratch import materialize, materialize_with_metrics


def topological_order(calls: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return the `anchor`, `depth` and `circular` flag of each call that depends on another.

    `calls` has a unique `call` and its log sort key, `slot`. `dependencies` has (`call`, `needed`)
    pairs. Sorting by anchor and depth, using slot and 0 for all other calls, places every call
    after its dependencies. A dependency is left unsatisfied only if it would close a cycle, in
    which case its call is flagged as circular.
    """
    # `trail` is the dependency path from the call at the anchor to the current call.
    initial_position = F.struct(
        F.col("slot").alias("anchor"),
        F.lit(0).alias("depth"),
        F.array("call").alias("trail"),
    )
    nodes = dependencies.select(
        F.explode(F.array("call", "needed")).alias("call")
    ).distinct()
    state = calls.join(nodes, "call").select("call", initial_position.alias("place"))
    state = materialize(state.withColumn("moved", F.lit(True)))

    position = F.col("place")
    closes_cycle = F.array_contains(position["trail"], F.col("call"))
    next_position = F.struct(
        position["anchor"].alias("anchor"),
        (position["depth"] + 1).alias("depth"),
        F.array_append(position["trail"], F.col("call")).alias("trail"),
    )
    while True:
        frontier = state.filter("moved").select(F.col("call").alias("needed"), "place")
        active_edges = lookup_join(dependencies, frontier, ["needed"]).filter(
            ~closes_cycle
        )
        candidate_positions = active_edges.groupBy("call").agg(
            F.max(next_position).alias("offer")
        )
        state = state.join(candidate_positions, "call", "left").select(
            "call",
            F.greatest("place", "offer").alias("place"),
            (F.col("offer") > position).alias("moved"),
        )
        state, metrics = materialize_with_metrics(state, moved=F.count_if("moved"))
        if not metrics["moved"]:
            break

    edges = lookup_join(
        dependencies, state.select(F.col("call").alias("needed"), "place"), ["needed"]
    )
    cycle_flags = edges.groupBy("call").agg(F.bool_or(closes_cycle).alias("circular"))
    return state.join(cycle_flags, "call").select(
        "call", "place.anchor", "place.depth", "circular"
    )
