import random
from collections import defaultdict

import pytest

from starshelf.llm import queries
from starshelf.llm.line_dedup import dedup_lines, without_shared_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    query_documents,
    lower,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows

TWENTY = "A line of twenty: é😀"
NINETEEN = "A line of 19: éé😀😀😀"
RESULT_COLUMNS = ["doc_id", "text", "n_lines", "dropped"]


def brute_force(rows):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[lower(line).strip(" \t\v\f\r")].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keys = enumerate(lower(line).strip(" \t\v\f\r") for line in lines)
        candidates = ((i, doc_ids_by_line[key]) for i, key in keys if len(key) >= 20)
        dropped = {i for i, ids in candidates if len(ids) >= 3 and doc_id != max(ids)}
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in dropped
        )
        yield doc_id, deduped_text, len(lines), sorted(dropped)


@pytest.mark.usefixtures("salted")
def test_matches_brute_force(spark):
    rng = random.Random(4)
    lines = [
        TWENTY,
        f" {lower(TWENTY)}\t\r",
        TWENTY.upper(),
        f"\u00a0{TWENTY}",
        NINETEEN,
        "",
    ] * 20
    lines += [f"a rarer line with the number {i}" for i in range(200)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 8))) for _ in range(150)]
    long_text = "\n".join(f"{TWENTY}\nline {i}" for i in range(30_000))
    rows = list(enumerate([long_text, *texts, *EDGE_CASE_TEXTS]))
    result_df = dedup_lines(
        with_conflicting_columns(
            make_corpus_df(spark, rows), "dropped", "n_lines", "key", "position"
        )
    )
    assert_rows(result_df.select(*RESULT_COLUMNS), brute_force(rows))


def test_document_frequency_ignores_duplicates_and_null_ids(spark):
    rows = [(1, TWENTY), (1, TWENTY), (2, f"{TWENTY}\n{TWENTY}"), (None, TWENTY)]
    assert_rows(dedup_lines(make_corpus_df(spark, rows)).select("doc_id", "text"), rows)


def test_updates_only_text_and_n_chars(spark):
    changed_rows = [(1, TWENTY, 20), (1, TWENTY, 20), (2, f"x\n{TWENTY}\n", 23)]
    unchanged_rows = [
        (3, f"{TWENTY}\n{TWENTY}", None),
        (None, TWENTY, 20),
        (4, None, 7),
    ]
    docs_df = table(
        spark, changed_rows + unchanged_rows, "doc_id long, text string, n_chars long"
    )
    docs_df = with_conflicting_columns(docs_df, "row", "dropped")
    result_df = without_shared_lines(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    expected = [(1, "", 0), (1, "", 0), (2, "x\n", 2), *unchanged_rows]
    assert_rows(result_df, [(*row, "mine", "mine", "mine") for row in expected])


def test_empty_corpus(spark):
    assert_rows(dedup_lines(make_corpus_df(spark, [])), [])


def test_query_matches_sql_on_sample_documents(spark, data_dir):
    expected = query_documents(data_dir, queries.DEDUPLICATED_LINES_SQL)
    assert_rows(queries.deduplicated_lines(spark, data_dir), expected)
