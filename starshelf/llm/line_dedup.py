"""Remove boilerplate lines, such as menus, notices and signatures, repeated across documents.

Counts and joins use only 128-bit line hashes. A document's text is shuffled only if it has lines to
remove, in order to join it with their positions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.llm.expressions import WHITE_SPACE, ascii_lower, bind, text_or_empty
from starshelf.operators.joins import lookup_join, bitmap_filtered_join
from starshelf.sources.scratch import materialize_as_parquet

_HASH_COLUMNS = ["hash_high", "hash_low"]


def dedup_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove shared lines from `text`, adding the original `n_lines` and the `dropped` positions.

    Lines are split on line feeds and compared after trimming whitespace and lowercasing ASCII.
    A line of at least `min_length` code points that appears in at least `min_documents` documents
    is kept only in the one with the largest `doc_id`, which retains every occurrence.

    Null or empty text counts as one empty line and is unchanged; text with every line removed
    becomes empty. Text is never truncated. Duplicate rows count as one document and get the same
    result. Rows with a null `doc_id` are neither counted nor modified. Empty input returns no rows.
    Other columns pass through, unless an output column of the same name overwrites them.
    """
    lines = F.split(text_or_empty(), "\n")
    hashes = materialize_as_parquet(
        _line_hashes(docs, lines, min_length), "line_hashes"
    )
    duplicate_hashes = (
        hashes.groupBy(*_HASH_COLUMNS)
        .agg(
            F.count_distinct("doc_id").alias("documents"),
            F.max("doc_id").alias("keeper"),
        )
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )
    dropped_by_doc = (
        lookup_join(hashes, duplicate_hashes, _HASH_COLUMNS)
        .filter(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
    )

    dropped = F.col("dropped")
    deduped_text = bind(
        lines, lambda all_lines: _concat_remaining_lines(all_lines, dropped)
    )
    joined = bitmap_filtered_join(
        docs.drop("dropped", "n_lines"), dropped_by_doc, "doc_id", "left"
    )
    return (
        joined.withColumn("n_lines", F.size(lines).cast("long"))
        .withColumn(
            "text", F.when(dropped.isNull(), F.col("text")).otherwise(deduped_text)
        )
        .withColumn("dropped", F.coalesce(dropped, F.array()))
    )


def without_shared_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Apply `dedup_lines`, returning only the input columns and updating `n_chars` if present."""
    packed_row = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped = dedup_lines(
        docs.select("doc_id", "text", packed_row), min_documents, min_length
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("dropped") == 0, row["n_chars"]).otherwise(
            F.length("text")
        )
        row = row.withField("n_chars", n_chars)
    return deduped.select(row.alias("row")).select("row.*")


def _line_hashes(docs: DataFrame, lines: Column, min_length: int) -> DataFrame:
    key = F.col("key")
    return (
        docs.filter(F.col("doc_id").isNotNull())
        .select("doc_id", F.posexplode(lines).alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .filter(F.length("line") >= min_length)
        .withColumn("key", ascii_lower(F.col("line")))
        .select(
            "doc_id",
            "position",
            *(F.xxhash64(F.lit(name), key).alias(name) for name in _HASH_COLUMNS)
        )
    )


def _concat_remaining_lines(lines: Column, dropped_positions: Column) -> Column:
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
    )
    return F.array_join(
        F.transform(kept_positions, lambda position: lines[position]), "\n"
    )
