"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Its result is
materialized as Parquet before the next stage reads it, so executor loss only requires a task retry.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starshelf.llm import bpe, language_id, mixing
from starshelf.llm.expressions import sha256, text_or_empty
from starshelf.llm.lattice import Vocabulary
from starshelf.llm.line_dedup import without_shared_lines
from starshelf.llm.minhash import MinHash
from starshelf.llm.near_dedup import drop_near_duplicates
from starshelf.llm.queries import BPE_FILE, MULTILINGUAL_PIECES_FILE, SOURCE_WEIGHTS
from starshelf.llm.tables import read_documents, tokenizer_file
from starshelf.session import build_session
from starshelf.sources.scratch import materialize_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labels; drop texts with no letters or no clear language."""
    vocabulary = Vocabulary.from_rank_file(tokenizer_file(MULTILINGUAL_PIECES_FILE))
    return language_id.keep_languages(
        docs, language_id.train_languages(docs, vocabulary)
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in three or more documents, keeping each in one document."""
    return without_shared_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (at least 80% five-word shingle similarity)."""
    return drop_near_duplicates(docs, MinHash(threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights."""
    doc_sizes = mixing.document_sizes(docs)
    mix_plan = mixing.plan_mix(
        doc_sizes, mixing.cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    return mixing.apply_mix_plan(docs, mix_plan)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `token_ids`, the token count, and the decoded text's SHA-256 per document copy."""
    tokenizer = bpe.ByteBpe.from_file(tokenizer_file(BPE_FILE))
    return bpe.decode_documents(
        bpe.encode_documents(docs, tokenizer), tokenizer
    ).select(
        "doc_id",
        "token_ids",
        bpe.token_count().alias("n_tokens"),
        sha256(text_or_empty()).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean, mix, and tokenize the documents in a data directory."""
    docs = read_documents(spark, sf_dir)
    for stage_name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), stage_name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokens")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
