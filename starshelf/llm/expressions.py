"""Column expressions shared by the corpus operators."""

import re
import string
from collections.abc import Callable, Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace: space, and tab through carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return F.sha2(text, 256)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark would otherwise re-evaluate it for each reference, and for each element inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def literals_to_regex(literals: Iterable[str]) -> str:
    """Build a regex that matches any of the literals, testing common prefixes only once."""
    sorted_literals = sorted(set(literals))
    branches = [
        (
            re.escape(prefix) + literals_to_regex(literal[1:] for literal in group)
            if prefix
            else ""
        )
        for prefix, group in groupby(sorted_literals, key=lambda literal: literal[:1])
    ]
    if not branches:
        return "(?!)"
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"
