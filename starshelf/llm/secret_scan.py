"""Detect credentials in a corpus so they can be redacted before a model memorises them.

Each rule's regex is converted to a Boolean trigram query and evaluated against an inverted index,
so the regex only runs on its candidate documents. Rules with no required trigrams, such as a
sequence of hex digits, fall back to a full scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starshelf.llm import trigrams
from starshelf.llm.expressions import text_or_empty
from starshelf.operators.joins import bitmap_filtered_join


@dataclass(frozen=True)
class Rule:
    """A secret type and the Java regex that detects it.

    Capture group `group` holds the secret and must end the match; use a lookahead for trailing
    context. Matches whose secret is shorter than `min_length` are consumed but not reported.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to sensitive key names, cloud access key IDs, and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Publicly documented credential formats, identified by prefix or surrounding context.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    Rule("code_host_token", r"(?<!\w)gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", group=1, min_length=4),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return one row per match with `doc_id`, `kind`, `start`, `end` and `secret_start`.

    Offsets are in code points and `end` is exclusive. A match includes any key name preceding the
    secret. Matches of one kind are leftmost and non-overlapping; different kinds may overlap.
    `index` is a precomputed `trigram_index` of the documents. If omitted, an index is built on the
    fly for just the trigrams the rules require.

    Texts are scanned in full, regardless of length. Null or empty texts and an empty corpus yield
    no rows. Matches from duplicate rows are deduplicated. Rows with a null `doc_id` cannot be
    indexed, so every rule runs on them. Other columns are ignored.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("give one or more rules, each of its own kind")
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    texts, may_match = _with_candidates(texts, rules, index)
    rule_matches = F.array(*(_find_matches(rule, may_match[rule]) for rule in rules))
    matches = texts.select(
        "doc_id", F.xxhash64("text").alias("digest"), F.inline(rule_matches)
    )
    keys = ["doc_id", "digest", "kind"]
    exploded = matches.select(
        *keys, "min_length", F.posexplode("steps").alias("number", "step")
    )

    end_offset = F.sum("step.advance").over(Window.partitionBy(*keys).orderBy("number"))
    spans = (
        exploded.distinct()
        .withColumn("end", end_offset)
        .filter("step.secret >= min_length")
    )
    start, secret_start = (
        F.col("end") - F.col("step")[field] for field in ("match", "secret")
    )
    offset_cols = start.alias("start"), "end", secret_start.alias("secret_start")
    return spans.select("doc_id", "kind", *offset_cols)


def _with_candidates(
    texts: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> tuple[DataFrame, dict[Rule, Column]]:
    """Return the texts joined to the index search results, and a candidate predicate per rule."""
    may_match = dict.fromkeys(rules, F.lit(True))
    queries = {rule: trigrams.trigram_query(rule.pattern) for rule in rules}
    queries = {
        rule: query for rule, query in queries.items() if query != trigrams.ANY_TEXT
    }
    if not queries:
        return texts, may_match
    if index is None:
        query_trigrams = set().union(*(query.trigrams() for query in queries.values()))
        index = trigrams.trigram_index(texts, query_trigrams)

    for query_idx, rule in enumerate(queries):
        may_match[rule] = F.col("doc_id").isNull() | F.array_contains(
            "meets", query_idx
        )
    candidates = trigrams.search(index, list(queries.values()))
    return bitmap_filtered_join(texts, candidates, "doc_id", "left"), may_match


def _find_matches(rule: Rule, may_match: Column) -> Column:
    """Compute each match's length, secret length and end offset relative to the previous end."""
    text = F.col("text")
    fields = {
        "advance": F.regexp_extract_all(
            text, F.lit(rf"\G(?s:.*?)(?:{rule.pattern})"), 0
        ),
        "match": F.regexp_extract_all(text, F.lit(rule.pattern), 0),
        "secret": F.regexp_extract_all(text, F.lit(rule.pattern), rule.group),
    }
    sizes = F.arrays_zip(
        *(F.transform(fields[name], F.length).alias(name) for name in fields)
    )
    return F.struct(
        F.lit(rule.kind).alias("kind"),
        F.lit(rule.min_length).alias("min_length"),
        F.when(
            F.ifnull(may_match, F.lit(False)) & text.rlike(rule.pattern), sizes
        ).alias("steps"),
    )
