import math
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from starshelf.llm import lattice, queries
from starshelf.llm.language_id import (
    identify_languages,
    keep_languages,
    train_languages,
)
from starshelf.llm.lattice import Lattice, Vocabulary, build_lattices
from tests.llm.corpora import (
    make_corpus_df,
    query_documents,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows

PIECES = [
    b" ",
    b"a",
    b"b",
    b"\xc3",
    b"\xa9",
    b"ab",
    b" a",
    b"bab",
    b"\xc3\xa9",
    b"a ",
    b" abba",
]
WORDS = ["a", "abab", "babba", "abba", "éab", "b" * 40]
SCHEMA = "doc_id long, text string, lang string"


def segmentations(data):
    if not data:
        yield ()
    for piece_id, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from ((piece_id, *rest) for rest in segmentations(data[len(piece) :]))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.of(PIECES)


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rows = [
        (1, "abba ab bab", "ab"),
        (2, "xyz zyx yé", "xy"),
        (3, "qqq", None),
        (None, "7", "no"),
    ]
    return train_languages(
        with_conflicting_columns(table(spark, rows, SCHEMA), "word", "count"),
        vocabulary,
    )


def test_lattice_sums_over_all_segmentations(vocabulary):
    probs = np.random.default_rng(0).random((vocabulary.size, 2))
    likelihoods, expected_counts = [], Counter()
    for frequency, word in enumerate(WORDS, start=1):
        path_probs = {
            path: probs[list(path)].prod(axis=0)
            for path in segmentations(f" {word}".encode())
        }
        likelihoods.append(sum(path_probs.values()))
        for path, path_prob in path_probs.items():
            for piece_id in path:
                expected_counts[piece_id] += (
                    frequency * path_prob[0] / likelihoods[-1][0]
                )

    words, log_probs = pa.array(WORDS), np.log(probs)
    with mock.patch.object(lattice, "LATTICE_CELLS", 6):
        batch_scores = [
            batch.log_likelihoods(log_probs)
            for _, batch in build_lattices(words, vocabulary)
        ]
    assert len(batch_scores) > 2 and np.allclose(
        np.vstack(batch_scores), np.log(likelihoods)
    )
    counts = Lattice(words, vocabulary).expected_counts(
        log_probs[:, 0], np.arange(1, 7)
    )
    assert np.allclose(
        counts, [expected_counts[piece_id] for piece_id in range(vocabulary.size)]
    )


def test_score_equals_posterior_probability(spark, model):
    paths = list(segmentations(" éa".encode()))
    joint_probs = sum(
        np.exp(model.log_probs[list(path)].sum(axis=0) + model.log_priors)
        for path in paths
    )
    prediction = identify_languages(
        make_corpus_df(spark, [(1, "12 Éa!")]), model
    ).first()
    assert prediction["lang_pred"] == model.languages[joint_probs.argmax()]
    assert math.isclose(prediction["score"], joint_probs.max() / joint_probs.sum())


def test_handles_edge_case_rows(spark, model):
    suffix_dominated_text = "ab " * 100_000 + "xyz" * 200_000
    cases = [
        (None, "und"),
        ("", "und"),
        ("42 😀 !?", "und"),
        ("ABBA", "ab"),
        ("zzyx", "xy"),
    ]
    rows = [
        (doc_id, *case)
        for doc_id, case in enumerate([*cases, (suffix_dominated_text, "xy")])
    ]
    rows += [rows[3], (None, "bab", "ab")]
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, rows), "lang_pred", "score"
    )
    predictions = (
        identify_languages(docs_df, model)
        .select("doc_id", "lang_pred", "score")
        .collect()
    )
    assert [row[:2] for row in predictions] == [(row[0], row[2]) for row in rows]
    assert all(
        row[2] == 0 if row[1] == "und" else 0.99 < row[2] <= 1 for row in predictions
    )

    filtered_df = keep_languages(docs_df, model, ["ab"])
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select("doc_id", "score"),
        [(3, "mine"), (3, "mine"), (None, "mine")],
    )
    assert_rows(identify_languages(make_corpus_df(spark, []), model), [])
    assert_rows(
        identify_languages(make_corpus_df(spark, [(1, None)]), model),
        [(1, None, "und", 0.0)],
    )


def test_ties_resolve_to_first_language_and_can_be_filtered_out(spark, vocabulary):
    docs_df = table(
        spark, [(1, "same", "c"), (2, "same", "a"), (3, "same", "b")], SCHEMA
    )
    model = train_languages(docs_df, vocabulary, iterations=1)
    assert_rows(
        identify_languages(docs_df, model).select("lang_pred", "score"),
        [("a", 1 / 3)] * 3,
    )
    assert_rows(keep_languages(docs_df, model), [])


def test_predicts_undetermined_without_training_labels(spark, vocabulary):
    model = train_languages(table(spark, [], SCHEMA), vocabulary)
    assert_rows(
        identify_languages(make_corpus_df(spark, [(1, "ab")]), model),
        [(1, "ab", "und", 0.0)],
    )


def test_sampling_retains_rare_language(spark, vocabulary):
    docs_df = table(
        spark,
        [*((doc_id, "abba", "ab") for doc_id in range(999)), (999, "xyz", "xy")],
        SCHEMA,
    )
    model = train_languages(
        docs_df, vocabulary, documents_per_language=20, iterations=1
    )
    assert np.allclose(np.exp(model.log_priors), [0.999, 0.001])
    assert identify_languages(docs_df, model).filter("lang_pred != lang").isEmpty()


def test_held_out_accuracy(spark, data_dir):
    labels = dict(query_documents(data_dir, "SELECT doc_id, lang FROM documents"))
    rows = queries.predicted_languages(spark, data_dir).collect()
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert len(rows) == len(labels) and 0.25 < len(is_correct) / len(rows) < 0.42
    assert sum(is_correct) >= 0.97 * len(is_correct)
