"""Helpers for reading operator and shuffle metrics from Spark's executed plans."""

from collections.abc import Callable, Iterator
from unittest import mock

from py4j.java_gateway import JavaObject
from pyspark.sql.classic.dataframe import DataFrame


def collect_operator_metrics(
    job: Callable[[], DataFrame], operator: str, metric: str
) -> list[int]:
    """Run a job and return `metric` for each matching operator in its checkpoint and result plans."""
    original_checkpoint = DataFrame.checkpoint
    with mock.patch.object(
        DataFrame, "checkpoint", autospec=True, side_effect=original_checkpoint
    ) as checkpoint_spy:
        result_df = job()
    result_df.collect()
    dfs = [result_df, *(call.args[0] for call in checkpoint_spy.call_args_list)]
    nodes = (
        node for df in dfs for node in _nodes(df._jdf.queryExecution().executedPlan())
    )
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == operator
    ]


def measure_shuffle_bytes(job: Callable[[], DataFrame]) -> int:
    """Run a job and return its total uncompressed shuffle size in bytes."""
    return sum(collect_operator_metrics(job, "Exchange", "dataSize"))


def _nodes(plan: JavaObject) -> Iterator[JavaObject]:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _nodes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _nodes(plan.plan())
    for i in range(plan.children().size()):
        yield from _nodes(plan.children().apply(i))
