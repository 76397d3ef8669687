"""Column expressions for the text fields of a review."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A product URL is this prefix followed by the product ID.
PRODUCT_URL_PREFIX = "https://books.example/dp/"
# Approximate factor by which text grows in bytes when tokenized for term counting or weighting.
WORD_EXPANSION_FACTOR = 8


def product_url(prefix: str = PRODUCT_URL_PREFIX) -> Column:
    """Return the product page URL, or null if `asin` is null."""
    return F.concat(F.lit(prefix), F.col("asin"))


def book_format() -> Column:
    """Return the trimmed, lowercase book format, or null if it is missing or blank."""
    return F.nullif(F.lower(F.trim("style.format")), F.lit(""))


def helpful_votes() -> Column:
    """Parse the helpful vote count from a string like '1,204'; 0 if it is missing or malformed."""
    digits = F.replace("vote", F.lit(","))
    return F.when(digits.rlike(r"\A[0-9]{1,18}\z"), digits.try_cast("long")).otherwise(
        0
    )


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of Unicode letters, preserving their order."""
    # Lowercasing a non-ASCII letter can produce a letter plus a combining mark, so tokenize first.
    pretokenized = F.array_join(F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0), " ")
    unicode_tokens = F.regexp_extract_all(F.lower(pretokenized), F.lit("[^ ]+"), 0)
    ascii_tokens = F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), 0)
    return F.when(F.length(text) == F.octet_length(text), ascii_tokens).otherwise(
        unicode_tokens
    )
