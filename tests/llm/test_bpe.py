import hashlib
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starshelf.llm import batches, queries
from starshelf.llm.batches import WordCache
from starshelf.llm.bpe import ByteBpe, decode_documents, encode_documents
from starshelf.llm.tables import tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    query_documents,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan

FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u3000",
        "'",
        "'s",
        "'ll",
        "re",
        "!",
        "-",
        "=",
        "0",
        "12",
    ),
    *(
        "a",
        "the",
        " the",
        "ing",
        "é",
        "中",
        "😀",
        "\x00",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ),
    *(".", ",", "\u0085", "×"),
]
RUNS = st.builds(
    str.__mul__, st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 70, 400])
)
TEXTS = st.lists(RUNS, min_size=1, max_size=60).map("".join)


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.from_file(tokenizer_file(queries.BPE_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_file(queries.BPE_FILE)))


def encode_unchunked(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, derandomize=True, max_examples=300)
@given(TEXTS, st.integers(5, 500))
def test_chunked_encoding_matches_unchunked(bpe, library, text, chunk_size):
    chunks = bpe.encode(
        pa.array([text[i : i + chunk_size] for i in range(0, len(text), chunk_size)])
    )
    token_ids = bpe.concatenate([chunk.values.to_numpy() for chunk in chunks])
    assert token_ids.tolist() == encode_unchunked(library, text)


def test_full_cache_does_not_change_token_ids(bpe, library):
    cache = WordCache()
    texts = [" ".join(random_words(seed % 7, 200)) for seed in range(14)]
    with mock.patch.object(batches, "MEMO_BYTES", 15_000):
        actual = [bpe.encode(pa.array([text]), cache)[0].as_py() for text in texts]
    assert actual == [encode_unchunked(library, text) for text in texts]


def test_round_trips_edge_case_documents(spark, bpe, library):
    hard_to_split_texts = [
        "".join(random_words(1, 20_000)),
        "x" + "a" * 30_000,
        "😀\n" * 900,
        "a<|endoftext|> b" * 200,
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *hard_to_split_texts,
                " ".join(random_words(2, 50_000)),
                "b" * 997,
                "b" * 998,
            ]
        )
    )
    rows += [
        rows[3],
        rows[8],
        rows[8],
        (None, "no id"),
        (None, hard_to_split_texts[2]),
        (None, hard_to_split_texts[3]),
    ]
    docs = with_conflicting_columns(
        make_corpus_df(spark, rows), "token_ids", "leaf", "digest"
    )
    actual = decode_documents(encode_documents(docs, bpe, leaf_chars=997), bpe)
    assert_rows(
        actual,
        [
            (doc_id, encode_unchunked(library, text), text or "")
            for doc_id, text in rows
        ],
    )
    # One Python worker each for single-chunk documents, chunks of longer ones, and concatenation.
    assert get_physical_plan(actual).count("ArrowEvalPython") == 3
    assert_rows(
        decode_documents(encode_documents(make_corpus_df(spark, []), bpe), bpe), []
    )


def test_encodes_full_size_chunks_of_mixed_scripts(spark, bpe, library):
    text = "a 😀" * 25_000
    assert_rows(
        encode_documents(make_corpus_df(spark, [(1, text)]), bpe),
        [(1, encode_unchunked(library, text))],
    )


def test_decoding_arbitrary_ids_matches_reference(spark, bpe, library):
    id_sequences = [list(range(start, 50_300, 97)) for start in range(97)] + [
        [172, 253],
        [],
    ]
    cases = [
        (ids, library.decode(ids, skip_special_tokens=False)) for ids in id_sequences
    ]
    cases += [(None, ""), ([64, None, -1, 65], "ab")]
    assert_rows(
        decode_documents(table(spark, cases, "token_ids array<int>"), bpe), cases
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file(tokenizer_file("word_bpe_49k.json"))


def test_round_trip_report_matches_reference_on_sample_documents(
    spark, data_dir, library
):
    expected = []
    for doc_id, text in query_documents(data_dir, "SELECT doc_id, text FROM documents"):
        ids = encode_unchunked(library, text)
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((doc_id, len(ids), *digests))
    assert_rows(queries.token_round_trips(spark, data_dir), expected)
