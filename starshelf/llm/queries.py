"""Predefined corpus reports. Each takes a SparkSession and a data directory and returns a DataFrame.

Reports return digests instead of large values so that runs are cheap to compare. Where present,
the `<NAME>_SQL` constant next to a report is a simple DuckDB SQL reference implementation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.llm import bpe, language_id, mixing, secret_scan
from starshelf.llm.embedding_dedup import near_duplicate_vectors
from starshelf.llm.expressions import sha256, text_or_empty
from starshelf.llm.lattice import Vocabulary
from starshelf.llm.line_dedup import dedup_lines
from starshelf.llm.minhash import MinHash
from starshelf.llm.near_dedup import near_duplicates
from starshelf.llm.tables import read_documents, read_embeddings, tokenizer_file

BPE_FILE = "byte_bpe_50k.json"
MULTILINGUAL_PIECES_FILE = "byte_bpe_multi_50k.tiktoken"
# Weights assigned round-robin to sources, ordered by name.
SOURCE_WEIGHTS = (5, 2, 1)

_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"


def secrets_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as 'kind:start:end', with counts and a digest for base rules."""
    docs = read_documents(spark, data_dir)
    kinds = [rule.kind for rule in secret_scan.RULES]
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    kind = F.col("kind")
    span = F.struct(
        "start",
        F.array_position(F.lit(kinds), kind),
        F.concat_ws(":", kind, "start", "end").alias("text"),
    )

    def concat_sorted_spans(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans))["text"], ",")

    findings = secret_scan.find_secrets(docs).groupBy("doc_id")
    findings = findings.agg(
        *(F.count_if(kind == name).alias(f"n_{name}") for name in base_kinds),
        concat_sorted_spans(F.when(kind.isin(base_kinds), span)).alias("base_sha256"),
        concat_sorted_spans(span).alias("spans"),
    )
    report = docs.select("doc_id").join(findings, "doc_id", "left").fillna(0).fillna("")
    return report.withColumn("base_sha256", sha256(F.col("base_sha256")))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from model training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    docs = read_documents(spark, data_dir).withColumn("held_out", fold == 1)
    vocabulary = Vocabulary.from_rank_file(tokenizer_file(MULTILINGUAL_PIECES_FILE))
    model = language_id.train_languages(docs.filter(~F.col("held_out")), vocabulary)
    predictions = language_id.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a digest of its remaining text."""
    return dedup_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("long").alias("n_dropped"),
        sha256(text_or_empty()).alias("kept_sha256"),
    )


DEDUPLICATED_LINES_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, regexp_replace({_LOWER_SQL.format("line")},
                             '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines),
judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3
              AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    tokenizer = bpe.ByteBpe.from_file(tokenizer_file(BPE_FILE))
    encoded = bpe.encode_documents(read_documents(spark, data_dir), tokenizer)
    return bpe.decode_documents(encoded, tokenizer).select(
        "doc_id",
        bpe.token_count().alias("n_tokens"),
        sha256(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        sha256(F.col("text")).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count (`taken`) for source weights of 5, 2 and 1."""
    sizes = mixing.document_sizes(read_documents(spark, data_dir))
    plan = mixing.plan_mix(sizes, mixing.cyclic_weights(sizes, SOURCE_WEIGHTS))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count and group at a cosine similarity of at least 0.95."""
    return near_duplicate_vectors(read_embeddings(spark, data_dir), threshold=0.95)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.85."""
    return near_duplicates(read_documents(spark, data_dir), MinHash(threshold=0.85))


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_WORDS_SQL.format(_LOWER_SQL.format("text"))} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(greatest(len(words) - 4, 1)),
                                   lambda i: array_to_string(words[i + 1:i + 5], ' '))) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""
