import math
import random
from collections import defaultdict

import pytest

from starshelf.llm import queries
from starshelf.llm.mixing import (
    cyclic_weights,
    document_sizes,
    plan_mix,
    apply_mix_plan,
)
from tests.llm.corpora import (
    query_documents,
    has_no_python_udfs,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows

DOCS_SCHEMA = "doc_id long, source string, text string"
SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_target_sizes(sizes, weights):
    """Allocate all words by weight, capping each source at 3x its size and redistributing the excess."""
    targets, remaining, uncapped = {}, sum(sizes.values()), set(sizes)
    while True:
        scale = remaining / sum(weights[source] for source in uncapped)
        over_cap = {
            source for source in uncapped if scale * weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: 3 * sizes[source] for source in over_cap}
        remaining, uncapped = (
            remaining - sum(targets[source] for source in over_cap),
            uncapped - over_cap,
        )


def check_plan(rows):
    """Assert the invariants of a plan with cyclic weights 5, 2, 1 and return its rows by source."""
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    targets = compute_target_sizes(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    )
    for source, source_rows in rows_by_source.items():
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert all(math.isclose(row["target"], targets[source]) for row in source_rows)
        assert all(
            math.floor(r["rate"]) <= r["copies"] <= math.ceil(r["rate"]) <= 3
            for r in source_rows
        )
        expected_size = sum(row["rate"] * row["size"] for row in source_rows)
        assert math.isclose(expected_size, targets[source], rel_tol=2e-6)
        sampled_size = sum(row["copies"] * row["size"] for row in source_rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row["size"] for row in source_rows) / 2 + 1
        )
    return rows_by_source


@pytest.fixture(scope="module")
def uneven():
    rng = random.Random(5)
    counts = {
        "B": 3,
        "a": 900,
        "b": 50,
        "c": 130,
        "z": 1,
        "é": 70,
        "😀": 200,
        None: 100,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (doc_id, source, int(rng.lognormvariate(4, 1.5)))
        for doc_id, source in enumerate(sources)
    ]


@pytest.mark.usefixtures("salted")
def test_sampling_rates_are_exponentially_tilted_and_plan_is_deterministic(
    spark, uneven
):
    sizes_df = table(spark, uneven, SIZES_SCHEMA)
    weights_df = cyclic_weights(sizes_df, (5, 2, 1))
    plan_df = plan_mix(sizes_df, weights_df)
    assert has_no_python_udfs(plan_df)
    for source_rows in check_plan(plan_df.collect()).values():
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in source_rows
            if 1e-200 < row["rate"] < 3
        ]
        assert all(math.isclose(tilt, tilts[0], rel_tol=1e-6) for tilt in tilts)
    assert_rows(
        plan_mix(table(spark, uneven[::-1], SIZES_SCHEMA).repartition(5), weights_df),
        plan_df.collect(),
    )


def test_uniform_sampling_rates_and_missing_source_weights(spark):
    rows = [(1, "a", 10), (2, "a", 30), (3, "b", 40), (4, "c", 20), (5, "d", 20)]
    weights_df = table(
        spark, [("a", 1.0), ("b", 3.0), ("c", None), ("unused", 9.0)], WEIGHTS_SCHEMA
    )
    plan_df = plan_mix(
        table(spark, rows, SIZES_SCHEMA), weights_df, volume=2 / 3, length_power=0
    )
    assert_rows(
        plan_df.select("doc_id", "rate"),
        [(1, 0.5), (2, 0.5), (3, 1.5), (4, 0.0), (5, 0.0)],
    )


def test_handles_edge_case_rows(spark):
    short_doc = (1, "a", "x\ty\u00a0z")
    duplicate_doc = (2, None, "w")
    long_doc = (3, "b", "w " * 300_000)
    excluded_docs = [
        (4, "b", None),
        (5, "c", ""),
        (6, "c", " \n"),
        (None, "a", "no id"),
    ]
    docs_df = table(
        spark,
        [short_doc, duplicate_doc, duplicate_doc, long_doc, *excluded_docs],
        DOCS_SCHEMA,
    )
    docs_df = with_conflicting_columns(docs_df, "size", "copies", "row")
    sizes_df = document_sizes(docs_df)
    plan_df = plan_mix(sizes_df, cyclic_weights(sizes_df, (5, 2, 1)))
    assert [row["size"] for row in check_plan(plan_df.collect())["a"]] == [2]
    mixed_df = apply_mix_plan(docs_df, plan_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert_rows(
        mixed_df.select("doc_id", "source", "text"),
        [short_doc] * 3 + [duplicate_doc] * 6 + [long_doc],
    )


def test_empty_corpus(spark):
    docs_df = table(spark, [], DOCS_SCHEMA)
    sizes_df = document_sizes(docs_df)
    assert_rows(
        apply_mix_plan(docs_df, plan_mix(sizes_df, cyclic_weights(sizes_df, (1,)))), []
    )


def test_query_returns_valid_plan_on_sample_documents(spark, data_dir):
    rows = queries.source_mix(spark, data_dir).collect()
    check_plan(rows)
    texts = query_documents(data_dir, "SELECT doc_id, text FROM documents")
    assert {row["doc_id"]: row["size"] for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text in texts
    }
    assert all(row["taken"] == row["copies"] * row["size"] for row in rows)
