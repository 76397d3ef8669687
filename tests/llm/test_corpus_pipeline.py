"""End-to-end tests for the five-stage corpus pipeline, using synthetic data."""

import corpus_pipeline
from starshelf.llm.queries import BPE_FILE
from tests.llm.corpora import table
from tests.support import assert_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "\nSubscribe to our newsletter today"


def test_empty_corpus(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == ["doc_id", "token_ids", "n_tokens", "decoded_sha256"]
    assert_rows(result_df, [])
