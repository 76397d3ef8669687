from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starshelf.functions.dates import (
    REPORT_YEARS,
    YearRange,
    extract_years,
    utc_day,
    utc_instant,
)
from starshelf.functions.text import book_format, helpful_votes, product_url, words
from starshelf.sources.tables import FEED_SCHEMA
from tests.support import make_df, unix_time


def evaluate(spark, expression, column, values):
    df = make_df(spark, [{column: value} for value in values], FEED_SCHEMA)
    return [row[0] for row in df.select(expression).collect()]


def assert_expression_results(spark, expression, column, cases):
    assert (
        dict(zip(cases, evaluate(spark, expression, column, cases), strict=True))
        == cases
    )


def test_extract_years_returns_every_report_year_in_text(spark):
    cases = {
        "03 5, 2005": [2005],
        "2005-03-05": [2005],
        "12 31, 1995": [],
        "01 1, 1996": [1996],
        "12 31, 2018": [2018],
        "01 1, 2019": [],
        "1999, edited 2001": [1999, 2001],
        "03 1999, 2001": [1999, 2001],
        "2005 2005": [2005],
        "2002003": [2002, 2003],
        "03 5, 2e+3": [],
        "unknown": [],
        None: [],
    }
    assert_expression_results(
        spark, extract_years(F.col("review_time")), "review_time", cases
    )


DATE_PIECES = ["1", "0", "20", "19", "96", "03 ", "2005", "2018", ", ", " ", "-", "é"]


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(DATE_PIECES), max_size=6).map("".join), min_size=100
    )
)
def test_extract_years_matches_substring_search(spark, texts):
    result = evaluate(
        spark, F.array_sort(extract_years(F.col("review_time"))), "review_time", texts
    )
    assert result == [
        [year for year in REPORT_YEARS if str(year) in text] for text in texts
    ]


def test_utc_day_returns_utc_date_or_null_outside_report_years(spark):
    cases = {
        unix_time("1996-01-01") - 1: None,
        unix_time("1996-01-01"): date(1996, 1, 1),
        unix_time("2019-01-01") - 1: date(2018, 12, 31),
        unix_time("2019-01-01"): None,
        unix_time("2005-03-05") * 1000: None,
        2**63 - 1: None,
        None: None,
    }
    assert_expression_results(
        spark, utc_day(F.col("unix_review_time")), "unix_review_time", cases
    )


def test_utc_instant_preserves_timestamp_in_session_timezone_dst_gap(spark):
    cases = {
        datetime(2018, 3, 11, 2, 30, 0, 7): (unix_time("2018-03-11") + 9000) * 10**6 + 7
    }
    assert_expression_results(
        spark, F.unix_micros(utc_instant(F.col("received_at"))), "received_at", cases
    )


def test_year_bitmask_round_trips_boundary_years(spark):
    year_range = YearRange(1900, 2028)
    boundary_years = [1900, 1963, 1964, 2028]
    df = spark.range(1).select(F.explode(F.lit(boundary_years * 2)).alias("year"))
    masks = df.agg(year_range.union(year_range.as_mask(F.col("year"))).alias("mask"))
    assert masks.select(year_range.in_mask(F.col("mask"))).first()[0] == boundary_years


@pytest.mark.parametrize(("first", "last"), [(2005, 2004), (96, 2018), (1996, 10_000)])
def test_year_range_rejects_invalid_bounds(first, last):
    with pytest.raises(ValueError, match="four-digit"):
        YearRange(first, last)


def test_words_tokenizes_unicode_letter_sequences(spark):
    cases = {
        "Isn't it 2 GOOD?": ["isn", "t", "it", "good"],
        "Très_größer\tПрочитано 読了!": ["très", "größer", "прочитано", "読了"],
        "İki": ["i̇ki"],
        "1984 \U0001f4da": [],
        "": [],
        None: None,
    }
    assert_expression_results(spark, words(F.col("review_text")), "review_text", cases)


def test_words_does_not_truncate_long_text(spark):
    [tokens] = evaluate(
        spark, words(F.col("review_text")), "review_text", ["é " * 50_000 + "end"]
    )
    assert (len(tokens), tokens[-1]) == (50_001, "end")


def test_unparseable_votes_default_to_zero(spark):
    cases = {
        "7": 7,
        "1,204": 1204,
        "9" * 18: 10**18 - 1,
        "9" * 19: 0,
        "8\n": 0,
        "-3": 0,
        None: 0,
    }
    assert_expression_results(spark, helpful_votes(), "vote", cases)


def test_book_format_is_lowercased_and_trimmed(spark):
    styles = [{"format": " Audio CD "}, {"format": " "}, {"format": None}, None]
    assert evaluate(spark, book_format(), "style", styles) == [
        "audio cd",
        None,
        None,
        None,
    ]


def test_product_url_accepts_custom_prefix_and_keeps_leading_zeros(spark):
    cases = {"007": "https://shop.example/007", None: None}
    assert_expression_results(
        spark, product_url("https://shop.example/"), "asin", cases
    )
