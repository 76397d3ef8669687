"""Inverted trigram index for finding the documents that may match a regular expression.

A match of `passw(or)?d` must contain "pas", "ass" and "ssw", plus either "swd" or all of "swo",
"wor" and "ord". This query is derived from the regex and evaluated using only the index (Cox,
"Regular Expression Matching with a Trigram Index", 2012). Trigrams are lowercase ASCII, so one
index supports both case-sensitive and case-insensitive patterns.
"""

import operator
import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.functions.bits import MASK_BITS, block_index, bit_mask_in_block
from starshelf.llm.expressions import literals_to_regex, text_or_empty

# Subexpressions and character classes that exceed these limits are not expanded into literals.
MAX_EXPANSIONS = 16
MAX_CLASS_SIZE = 6

# Java and Python interpret nested classes, \v and the u and x flags differently.
_UNSUPPORTED_SYNTAX_PATTERN = re.compile(
    r"\[\]?(?:\\.|[^\]\\])*\[|&&|\\v|\(\?[a-z]*[ux]"
)
# Chunks of 65,536 characters plus a two-character overlap, so no trigram is lost at a boundary.
# Bounded quantifiers must be possessive, or Java recurses on each emoji and overflows the stack.
_CHUNK_PATTERN = r"(?s)(?=(.{1,65538}+)).{1,65536}+"


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean AND or OR query over trigrams and nested subqueries."""

    needs_all: bool
    terms: frozenset["str | TrigramQuery"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by this query and its subqueries."""
        nested = (term.trigrams() for term in self.terms if not isinstance(term, str))
        return {term for term in self.terms if isinstance(term, str)}.union(*nested)

    def members(self, postings: Column) -> Column:
        """Return the bitmask of a block's matching documents, given a trigram-to-bitmask map."""
        masks = [
            (
                F.zeroifnull(postings[term])
                if isinstance(term, str)
                else term.members(postings)
            )
            for term in self.terms
        ]
        bitwise_op = Column.bitwiseAND if self.needs_all else Column.bitwiseOR
        return reduce(
            bitwise_op, masks, F.lit(-1 if self.needs_all else 0).cast("long")
        )


ANY_TEXT = TrigramQuery(True, frozenset())


def trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies, or `ANY_TEXT` if none can be derived."""
    if _UNSUPPORTED_SYNTAX_PATTERN.search(pattern):
        return ANY_TEXT
    try:
        return _sequence_query(regex_syntax.parse(pattern))
    except re.error:
        return ANY_TEXT


def trigram_index(
    docs: DataFrame, allowlist: Collection[str] | None = None
) -> DataFrame:
    """Build postings with one `members` bitmask per `trigram` and `block` of 64 document IDs.

    If `allowlist` is given, only those trigrams are indexed. A full index can be persisted and
    reused for any regex. Frequent trigrams have one row per block, which avoids skew. Null or empty
    texts and rows with a null `doc_id` produce no postings, and duplicate rows have no effect.
    """
    pattern = r"[\x00-\x7F]{3}" if allowlist is None else literals_to_regex(allowlist)
    chunks = F.regexp_extract_all(text_or_empty(), F.lit(_CHUNK_PATTERN), 1)
    chunk_trigrams = F.regexp_extract_all(
        F.lower("stretch"), F.lit(f"(?=({pattern}))"), 1
    )
    doc_id = F.col("doc_id")
    return (
        docs.filter(doc_id.isNotNull())
        .select("doc_id", F.explode(chunks).alias("stretch"))
        .select("doc_id", F.explode(F.array_distinct(chunk_trigrams)).alias("trigram"))
        .groupBy("trigram", block_index(doc_id).alias("block"))
        .agg(F.bit_or(bit_mask_in_block(doc_id)).alias("members"))
    )


def search(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return each candidate `doc_id` with the indices of the queries it satisfies in `meets`."""
    terms = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "members")))
    blocks = (
        index.filter(F.col("trigram").isin(terms))
        .groupBy("block")
        .agg(postings.alias("of"))
    )
    masks = F.array(*(query.members(F.col("of")) for query in queries))
    hits = blocks.select("block", F.posexplode(masks).alias("query", "mask")).filter(
        "mask != 0"
    )
    offsets = F.sequence(F.lit(0), F.lit(MASK_BITS - 1))
    offsets = F.filter(offsets, lambda offset: F.getbit("mask", offset) == 1)
    doc_id = (F.col("block") * MASK_BITS + F.col("place")).alias("doc_id")
    candidates = hits.withColumn("place", F.explode(offsets)).groupBy(doc_id)
    return candidates.agg(F.collect_list("query").alias("meets"))


def _all_of(terms: Iterable[str | TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(terms) - {ANY_TEXT})


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(terms)
    return ANY_TEXT if ANY_TEXT in terms else TrigramQuery(False, terms)


def _expansions_query(expansions: set[str]) -> TrigramQuery:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in expansions
    )


def _sequence_query(parts: Iterable[tuple]) -> TrigramQuery:
    """Expand runs of consecutive regex nodes up to `MAX_EXPANSIONS` and AND their queries."""
    clauses, prefixes = [], {""}
    for part in parts:
        expansions = _expand_part(part)
        if extended := _expand_sequence([prefixes, expansions]):
            prefixes = extended
            continue
        clauses.append(_expansions_query(prefixes))
        if expansions is None:
            clauses.append(_part_query(part))
        prefixes = expansions or {""}
    return _all_of([*clauses, _expansions_query(prefixes)])


def _part_query(part: tuple) -> TrigramQuery:
    match part[0].name, part[1]:
        case ("SUBPATTERN", (*_, inner)) | ("ATOMIC_GROUP", inner):
            return _sequence_query(inner)
        case "BRANCH", (_, branches):
            return _any_of(map(_sequence_query, branches))
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (min_repeats, _, inner):
            return _sequence_query(list(inner) * min(min_repeats, 3))
    return ANY_TEXT


def _expand_part(part: tuple) -> set[str] | None:
    """Return all strings a regex node matches, lowercased, or None if too many or non-ASCII."""
    match part[0].name, part[1]:
        case "LITERAL", code if code < 128:
            return {chr(code).lower()}
        case "RANGE", (low, high) if high < 128:
            return {chr(code).lower() for code in range(low, high + 1)}
        case "IN", members:
            return _union(list(map(_expand_part, members)), MAX_CLASS_SIZE)
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {""}
        case ("SUBPATTERN", (*_, inner)) | ("ATOMIC_GROUP", inner):
            return _expand_sequence(map(_expand_part, inner))
        case "BRANCH", (_, branches):
            alternatives = [
                _expand_sequence(map(_expand_part, branch)) for branch in branches
            ]
            return _union(alternatives, MAX_EXPANSIONS)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (0, 1, inner):
            return _union(
                [{""}, _expand_sequence(map(_expand_part, inner))], MAX_EXPANSIONS
            )
    return None


def _union(alternatives: list[set[str] | None], limit: int) -> set[str] | None:
    if None in alternatives:
        return None
    union = reduce(operator.or_, alternatives)
    return union if len(union) <= limit else None


def _expand_sequence(parts: Iterable[set[str] | None]) -> set[str] | None:
    prefixes = {""}
    for suffixes in parts:
        if suffixes is None or len(prefixes) * len(suffixes) > MAX_EXPANSIONS:
            return None
        prefixes = {prefix + suffix for prefix in prefixes for suffix in suffixes}
    return prefixes
