from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from starshelf.llm.fingerprints import Fingerprinter, with_fingerprints
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    jaccard,
    random_words,
    has_no_python_udfs,
    shingles,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows


def estimate_similarities(spark, pairs, scheme):
    pairs_df = table(spark, pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        *(scheme.fingerprint(F.col(column)).alias(column) for column in "ab")
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            scheme.likeness(F.col("a"), F.col("b"))
        ).collect()
    ]


@pytest.mark.parametrize("scheme", [Fingerprinter(), Fingerprinter(bins=1024, bits=1)])
def test_jaccard_estimate_is_unbiased(spark, scheme):
    lengths, pairs = (12, 100, 3_000), []
    for length, seed in product(lengths, range(40)):
        first, prefix_length = (
            random_words(seed, length),
            length * (20 + seed // 2) // 40,
        )
        second = first[:prefix_length] + random_words(99 + seed, length - prefix_length)
        pairs.append((" ".join(first), " ".join(second)))
    exact = [jaccard(shingles(first), shingles(second)) for first, second in pairs]
    errors = np.subtract(estimate_similarities(spark, pairs, scheme), exact).reshape(
        len(lengths), -1
    )
    assert abs(errors.mean(axis=1)).max() < 0.02
    assert abs(errors).max() < 0.13


def test_unrelated_short_texts_have_low_similarity(spark):
    pairs = [(f"left {i}", f"right {i}") for i in range(100)]
    assert max(estimate_similarities(spark, pairs, Fingerprinter())) < 0.1


def test_non_empty_bin_stores_low_bits_of_min_hash(spark):
    text = " ".join(random_words(1, 2_000))
    shingles_df = table(
        spark, shingles(text), ", ".join(f"{name} string" for name in "abcde")
    )
    hashes = sorted(
        (row[0] for row in shingles_df.select(F.xxhash64(*"abcde")).collect()),
        reverse=True,
    )
    min_hashes = [
        value for _, value in sorted({value >> 59: value for value in hashes}.items())
    ]
    expected = b"".join(
        bytes(v & 255 for v in min_hashes[i : i + 4])[::-1] for i in range(0, 32, 4)
    )
    result_df = with_fingerprints(
        make_corpus_df(spark, [(1, text)]), Fingerprinter(bins=32, bits=8)
    )
    assert result_df.first()["fingerprint"] == expected.hex()


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(2, 200_000))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, long_text.upper()]),
        (None, "ONE "),
        (3, "one"),
    ]
    result_df = with_fingerprints(
        with_conflicting_columns(make_corpus_df(spark, rows), "fingerprint")
    )
    assert has_no_python_udfs(result_df) and result_df.columns == [
        "doc_id",
        "text",
        "fingerprint",
        "a.b `c",
    ]
    fingerprints = [row["fingerprint"] for row in result_df.collect()]
    assert {len(fp) for fp in fingerprints} == {256}
    assert [fingerprints.index(fp) for fp in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        7,
        3,
        3,
    ]
    assert_rows(with_fingerprints(make_corpus_df(spark, [])), [])
    assert estimate_similarities(
        spark, [(None, ""), ("a b", "a  b")], Fingerprinter()
    ) == [1.0, 1.0]


def test_rejects_invalid_parameters():
    for params in ({"bins": 100}, {"bits": 3}, {"shingle_words": 0}):
        with pytest.raises(ValueError):
            Fingerprinter(**params)
