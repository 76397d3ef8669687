"""Encode texts into byte-level BPE tokens and decode them again, with a given tokenizer.

Long texts are split into fixed-length chunks, possibly mid-word, which are encoded by different
tasks and then merged as a binary tree. Each merge re-encodes a window of tokens around the
boundary, doubling it until its outer tokens match those of the two halves. BPE determines locally
whether two tokens can be adjacent, so the result is identical to encoding the text in one pass.
"""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starshelf.llm.batches import (
    WordCache,
    unflatten_bytes,
    flatten_bytes,
    list_offsets,
    use_small_batches,
)
from starshelf.llm.expressions import sha256, text_or_empty

MAX_CHUNK_CHARS = 32_768

# Pre-tokenization uses at most four characters of context, each of up to four bytes.
_SPLIT_CONTEXT_BYTES = 16
_WORDS_PER_CALL = 200
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer with a lookup table, `spells`, from token id to bytes.

    `reach` is the number of bytes around a split point within which the split can change the words
    and special tokens that the tokenizer recognizes.
    """

    tokenizer: Tokenizer
    spells: pa.Array
    reach: int

    @classmethod
    def from_file(cls, path: str | Path) -> "ByteBpe":
        """Load a tokenizer from a `tokenizers` JSON file, with truncation and padding disabled."""
        config_json = Path(path).read_text(encoding="utf-8")
        _validate_byte_level_bpe(json.loads(config_json))
        tokenizer = Tokenizer.from_str(config_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        added = {
            i: t.content.encode()
            for i, t in tokenizer.get_added_tokens_decoder().items()
        }
        char_to_byte = _byte_alphabet()
        vocab = tokenizer.get_vocab(with_added_tokens=False)
        id_to_bytes = {
            i: bytes(map(char_to_byte.get, t))
            for t, i in vocab.items()
            if i not in added
        }
        id_to_bytes |= added
        token_bytes = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )
        context_bytes = _SPLIT_CONTEXT_BYTES + max(map(len, added.values()), default=0)
        return cls(tokenizer, token_bytes, context_bytes)

    def encode(self, texts: pa.Array, cache: WordCache | None = None) -> pa.Array:
        """Return the token ids of each text, tokenizing each distinct word only once."""
        data, offsets = flatten_bytes(texts)
        is_boundary = _word_boundary_mask(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encodings, indices = (cache or WordCache()).look_up(
            unflatten_bytes(data, word_offsets), self._encode_words
        )
        ids_per_word = encodings.take(indices)
        id_offsets = list_offsets(ids_per_word)[np.searchsorted(word_offsets, offsets)]
        return pa.ListArray.from_arrays(id_offsets, ids_per_word.flatten())

    def concatenate(self, chunks: list[np.ndarray]) -> np.ndarray:
        """Merge the token ids of consecutive chunks into the token ids of the full text."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        return self._join(
            self.concatenate(chunks[:middle]), self.concatenate(chunks[middle:])
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Tokenize words in batches, concatenating only words that cannot affect each other."""
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        data, offsets = flatten_bytes(words)
        is_batch_boundary = ~_word_boundary_mask(data)[offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        ids = []
        for batch in unflatten_bytes(data, offsets[is_batch_boundary]).to_pylist():
            ids += self.tokenizer.encode_batch_fast(
                [batch.decode()], add_special_tokens=False
            )[0].ids
        ids = pa.array(ids, pa.int32())
        token_offsets = flatten_bytes(self.spells.take(ids))[1]
        return pa.ListArray.from_arrays(np.searchsorted(token_offsets, offsets), ids)

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # The innermost matching token lies beyond `reach` of the window edge and chunk boundary.
        overlap = self.reach + 1
        ids = np.concatenate([left, right])
        width = 2 * overlap
        while True:
            start = self._between_characters(ids, max(len(left) - width, 0), -1)
            end = self._between_characters(ids, min(len(left) + width, len(ids)), 1)
            old_ids = ids[start:end]
            text = flatten_bytes(self.spells.take(old_ids))[0].tobytes().decode()
            new_ids = np.array(
                self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32
            )
            left_matches = start == 0 or np.array_equal(
                new_ids[:overlap], old_ids[:overlap]
            )
            right_matches = end == len(ids) or np.array_equal(
                new_ids[-overlap:], old_ids[-overlap:]
            )
            if left_matches and right_matches:
                return np.concatenate([ids[:start], new_ids, ids[end:]])
            width *= 2

    def _between_characters(self, ids: np.ndarray, index: int, step: int) -> int:
        """Return the nearest token index in direction `step` on a UTF-8 character boundary."""
        while (
            0 < index < len(ids) and self.spells[ids[index]].as_py()[0] & 0xC0 == 0x80
        ):
            index += step
        return index


def encode_documents(
    docs: DataFrame, bpe: ByteBpe, leaf_chars: int = MAX_CHUNK_CHARS
) -> DataFrame:
    """Return each row's `doc_id` and the `token_ids` of its full `text`, adding no special tokens.

    A special token's string in a text is encoded as that token. Texts of up to `leaf_chars` code
    points form a single chunk and are not shuffled. A null or empty text has no tokens. Duplicate
    rows are preserved, `doc_id` may be null, and an empty corpus returns no rows. Other columns are
    ignored.
    """
    use_small_batches(docs.sparkSession)
    broadcast_bpe = docs.sparkSession.sparkContext.broadcast(vars(bpe))
    cache = WordCache()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return ByteBpe(**broadcast_bpe.value).encode(texts, cache)

    @F.arrow_udf("array<int>")
    def concatenate(chunk_lists: pa.Array) -> pa.Array:
        local_bpe = ByteBpe(**broadcast_bpe.value)
        chunks = (
            [chunk.values.to_numpy() for chunk in row.values] for row in chunk_lists
        )
        return pa.array(map(local_bpe.concatenate, chunks), _TOKEN_IDS_TYPE)

    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    is_long = F.length("text") > leaf_chars
    short_docs = texts.filter(~is_long).select(
        "doc_id", encode("text").alias("token_ids")
    )

    chunk_texts = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{leaf_chars}}}+"), 0)
    chunks = texts.filter(is_long).withColumn("digest", sha256(F.col("text")))
    chunks = chunks.select(
        "doc_id", "digest", F.posexplode(chunk_texts).alias("number", "leaf")
    )
    # This shuffle distributes a text's chunks across tasks and deduplicates repeated rows.
    chunks = chunks.groupBy(*chunks.columns).agg(F.count("*").alias("repeats"))
    sorted_chunks = F.sort_array(F.collect_list(F.struct("number", "ids")))[
        "ids"
    ].alias("leaves")
    per_doc = chunks.withColumn("ids", encode("leaf")).groupBy(
        "doc_id", "digest", "repeats"
    )
    long_docs = per_doc.agg(sorted_chunks).withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "repeats"))
    )
    return short_docs.union(long_docs.select("doc_id", concatenate("leaves")))


def decode_documents(encoded: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode each row's `token_ids` into a `text` column, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8
    becomes U+FFFD. Other columns pass through, except an existing `text`, which is replaced.
    """
    use_small_batches(encoded.sparkSession)
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(bpe.spells)

    # Return the ids as well, so that this UDF is their only consumer. Spark then chains encoding
    # and decoding in one Python worker, instead of running the encoding in two.
    @F.arrow_udf("ids array<int>, text string")
    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(broadcast_vocab.value)))
        data, offsets = flatten_bytes(broadcast_vocab.value.take(valid_ids))
        texts = unflatten_bytes(data, offsets[list_offsets(id_lists)]).to_pylist()
        texts = pa.array([text.decode(errors="replace") for text in texts], pa.string())
        return pa.StructArray.from_arrays([id_lists, texts], ["ids", "text"])

    decoded = decode(F.col("token_ids").cast("array<int>"))
    return encoded.withColumns({"token_ids": decoded["ids"], "text": decoded["text"]})


def token_count() -> Column:
    """Return the length of `token_ids`."""
    return F.size("token_ids").cast("long")


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets that end a word regardless of wider context.

    These are the offsets where a space or line feed follows a visible character of one or two
    bytes, or where a period or comma follows a letter from a to z.
    """
    before, after = data[:-1], data[1:]
    is_visible = (before > 0x20) & (before < 0x7F)
    is_visible[1:] |= (data[:-2] > 0xC2) & (data[:-2] < 0xE0)
    is_letter = (before >= ord("a")) & (before <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & ((after == ord(" ")) | (after == ord("\n")))
    is_boundary[1:-1] |= is_letter & ((after == ord(".")) | (after == ord(",")))
    return is_boundary


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes.

    Vocabulary files store visible Latin-1 bytes as themselves and the rest from U+0100 onward.
    """
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and "merges" in model
        and model["vocab"].keys() >= _byte_alphabet().keys()
        and not any(map(model.get, unsupported))
        and not any(
            _word_boundary_mask(
                np.frombuffer(token["content"].encode(), np.uint8)
            ).any()
            or any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "only a byte-level BPE that keeps every byte of a text is supported"
        )
