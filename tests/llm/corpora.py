"""Small synthetic corpora and pure-Python reference implementations for operator tests."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "two words",
    "Émile ÉMILE émile",
    "😀 中文 \u00a0 x\r\ny\x00z",
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with at most three partitions from tuples and a DDL schema."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=False)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(3)


def make_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns or need escaping."""
    return df.select("*", *(F.lit("mine").alias(name) for name in (*names, "a.b `c")))


def random_words(seed: int, length: int) -> list[str]:
    """Generate random words with no repeated 5-grams."""
    rng = random.Random(seed)
    sizes = (rng.randint(2, 7) for _ in range(length))
    return ["".join(rng.choices(string.ascii_lowercase, k=size)) for size in sizes]


def lower(text: str) -> str:
    return text.translate(_ASCII_LOWERCASE_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, size: int = 5) -> set[tuple]:
    words = split_words(lower(text or ""))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def query_documents(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql).fetchall()


def has_no_python_udfs(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not re.search("EvalPython|InPandas|InArrow", plan)
