"""Boundary tests for each rule, with hand-computed results independent of the reference SQL."""

from datetime import date, timedelta

import pytest

from starshelf.queries import basics, models, products, reviewers, trends
from tests.support import assert_rows, unix_time, write_data_dir

FIRST_DAY = date(2010, 1, 1)


def date_from_offset(offset):
    return FIRST_DAY + timedelta(days=offset)


def make_review(asin="a", stars=None, on=None, year=None, by=None, **overrides):
    """Build a one-review list for use with + and *; `on` is a day offset from FIRST_DAY."""
    timestamp = None if on is None else unix_time(date_from_offset(on).isoformat())
    review_time = year and str(year)
    record = dict(
        asin=asin,
        overall=stars,
        unix_review_time=timestamp,
        review_time=review_time,
        reviewer_id=by,
    )
    return [record | overrides]


def make_rated_reviews(asin, *ratings, **overrides):
    return [row for stars in ratings for row in make_review(asin, stars, **overrides)]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *reviews):
        return query(spark, write_data_dir(tmp_path, reviews=sum(reviews, [])))

    return run_query


def test_date_audit(run):
    last_second = unix_time("2019-01-01") - 1
    result = run(
        trends.review_date_audit,
        make_review(year=2018, unix_review_time=last_second) * 2,
        make_review(year=2018, unix_review_time=last_second + 1),
        make_review(year=2009, on=0)
        + make_review(year=2002003, on=0)
        + make_review(year=1995, on=0),
    )
    expected_2010 = [
        (2010, status, 1) for status in ("differs", "several_years", "no_year")
    ]
    assert_rows(result, [(2018, "agrees", 2), (None, "text_only", 1), *expected_2010])


def test_star_distribution(run):
    result = run(
        trends.yearly_star_distribution,
        make_rated_reviews("a", 1, 5, 5, 4.5, None, year=1996),
    )
    expected = [(1996, 5, 1, 0, 0, 0, 2, 1, 1, 3.1), (1997, *[0] * 8, None)]
    assert_rows(result.filter("year < 1998"), expected)


def test_monthly_trend_uses_12_month_window_and_year_over_year_growth(run):
    result = run(
        trends.monthly_review_trend,
        make_review(on=30, by="u") * 2,
        make_review(on=31),
        make_review(on=365) * 3,
    )
    assert_rows(
        result.filter("review_count > 0 OR month_start = '2010-12-01'"),
        [
            (date(2010, 1, 1), 2, 1, 2, 2, None),
            (date(2010, 2, 1), 1, 0, 3, 3, None),
            (date(2010, 12, 1), 0, 0, 3, 3, None),
            (date(2011, 1, 1), 3, 0, 6, 4, 1.5),
        ],
    )


def test_cube_distinguishes_null_values_from_subtotals(run):
    result = run(
        trends.review_summary_cube,
        make_review("a", 4, on=0, by="u", style={"format": " Ebook "}, verified=True),
        make_review("b", None, on=365, by="u", style={"format": " "}, verified=True)
        + make_review("c", 5),
    )
    expected = [
        (5, None, "ebook", None, 1, 1, 1, 4.0),
        (5, None, None, None, 1, 1, 1, None),
    ]
    expected += [
        (6, None, None, True, 2, 1, 2, 2.0),
        (7, None, None, None, 2, 1, 2, 2.0),
    ]
    assert_rows(result.filter("subtotal > 4"), expected)


def test_rank_changes_allow_ties_and_compare_only_consecutive_years(run):
    result = run(
        trends.yearly_rank_changes,
        make_review("a", year=2000) * 2
        + make_review("b", year=2000) * 2
        + make_review("c", year=2000),
        make_review("c", year=2001) + make_review("a", year=2002),
    )
    tied_rows = [(2000, "a", 2, 1, None, None), (2000, "b", 2, 1, None, None)]
    later_rows = [(2001, "c", 1, 1, 3, 2), (2002, "a", 1, 1, None, None)]
    assert_rows(result, [*tied_rows, (2000, "c", 1, 3, None, None), *later_rows])


def test_streaks_break_ties_by_earliest_start_and_exclude_rank_101(run):
    filler_reviews = [make_review(f"p{i:03}", year=1996) for i in range(100)]
    streaks = [make_review("z", year=year) for year in (2000, 2002, 2003, 2005, 2006)]
    result = run(
        trends.top_pool_streaks,
        make_review(None, year=1996) * 2,
        *filler_reviews,
        *streaks,
    )
    assert_rows(
        result.filter("asin > 'p097'"),
        [("p098", 1, 100, 1, 1996), ("z", 5, 1, 2, 2002)],
    )


def test_concentration_rounds_up_top_one_percent_cutoff(run):
    long_tail = [make_review(f"p{i}", year="2000 2001") for i in range(99)]
    result = run(
        trends.yearly_review_concentration,
        *long_tail,
        make_review("hit", year="2000 2001") * 101 + make_review("more", year=2001),
    )
    expected = [
        (2000, 100, 200, 101 / 200, 0.495),
        (2001, 101, 201, 102 / 201, 1e4 / 101 / 201),
    ]
    assert_rows(result, expected)


def test_rating_changes_are_split_into_four_effects(run):
    result = run(
        trends.rating_change_breakdown,
        make_rated_reviews("a", 4, 4, 4, year=2000)
        + make_rated_reviews("b", 2, year=2000)
        + make_rated_reviews("gone", 1, year=2000),
        make_rated_reviews("a", 5, 0, year=2001)
        + make_rated_reviews("b", 1, year=2001)
        + make_rated_reviews("new", 5, 5, year=2001),
        make_rated_reviews("other", 3, year=2002)
        + make_rated_reviews("a", 3, year=2004),
    )
    expected = [
        (2001, 4.0, 3.0, 2, 0.5, 0.5, -1.0, 1.0),
        (2002, 3.0, 4.0, 0, *[None] * 4),
    ]
    assert_rows(result, expected)


def test_weighted_ratings_shrink_toward_global_mean(run):
    reviews = (
        make_rated_reviews("b", 5),
        make_rated_reviews("a", 5, 6),
        make_rated_reviews("c", 2),
    )
    result = run(products.weighted_top_rated_products, *reviews).select(
        "rank", "asin", "score"
    )
    assert_rows(result, [(1, "a", 105 / 26), (2, "b", 105 / 26), (3, "c", 102 / 26)])


def test_rolling_rating_uses_364_day_lookback(run):
    history = (
        make_review(stars=1, on=0),
        make_review(stars=3, on=364),
        make_review(stars=5, on=365),
    )
    assert_rows(
        run(products.product_rating_history, *history).drop("asin"),
        [
            (date_from_offset(0), 1, 1, 1.0, 1.0),
            (date_from_offset(364), 1, 2, 2.0, 2.0),
            (date_from_offset(365), 1, 3, 3.0, 4.0),
        ],
    )


def test_rating_trend_requires_two_dates_and_accounts_for_leap_years(run):
    rising = make_rated_reviews("a", 1, on=0) + make_rated_reviews("a", 5, 5, on=1461)
    result = run(
        products.product_rating_trend, rising, make_rated_reviews("b", 1, 5, on=0)
    )
    assert_rows(
        result, [("a", 3, 11 / 3, date_from_offset(0), date_from_offset(1461), 1.0)]
    )


def test_deduplication_keeps_latest_review_and_all_anonymous_reviews(run):
    repeat_reviews = make_rated_reviews("a", 5, by="u") + make_rated_reviews(
        "a", 1, 2, on=3, by="u"
    )
    result = run(
        products.repeat_review_impact,
        repeat_reviews,
        make_rated_reviews("a", 4, None),
        make_rated_reviews("b", 3, 3),
    )
    assert_rows(result, [("a", 5, 3, 2.4, 2.0)])


def test_rating_gap_requires_verified_and_unverified_reviews(run):
    result = run(
        products.verified_rating_gap,
        make_rated_reviews("a", 5, 4, 0, verified=True)
        + make_rated_reviews("a", 1, verified=False)
        + make_rated_reviews("a", 3),
        make_rated_reviews("b", 5, verified=True) + make_rated_reviews("b", 1),
    )
    assert_rows(result, [("a", 2, 1, 4.5, 1.0, 0.5, 1.0)])


def test_format_top_products_normalizes_formats_and_returns_top_five(run):
    ebooks = [make_review(asin, style={"format": " EBOOK"}) for asin in "abcdef"]
    other_reviews = make_review("f", style={"format": "ebook "}) + make_review(
        "x", style={"format": ""}
    )
    other_reviews += make_review("x")
    result = run(products.format_top_products, *ebooks, other_reviews)
    runners_up = [("ebook", rank, asin, 1) for rank, asin in enumerate("abcd", start=2)]
    assert_rows(result, [("ebook", 1, "f", 2), *runners_up, ("unknown", 1, "x", 2)])


def test_controversy_period_starts_on_non_extreme_rating_and_ends_on_tie(run):
    daily_ratings = [(5, 5, 1, 1), (3,), (5,), (3,), (1,)]
    result = run(
        products.controversy_periods,
        *(
            make_rated_reviews("a", *ratings, on=day)
            for day, ratings in enumerate(daily_ratings)
        ),
    )
    assert_rows(
        result,
        [
            ("a", date_from_offset(1), date_from_offset(3), 5.0),
            ("a", date_from_offset(4), None, 3.0),
        ],
    )


@pytest.mark.parametrize(
    ("query", "stars"), [(products.one_star_bursts, 1), (products.five_star_bursts, 5)]
)
def test_burst_detection_uses_30_day_baseline(run, query, stars):
    def make_burst(asin, day_offset, count=5):
        unverified = make_review(asin, stars, day_offset, verified=False)
        return make_review(asin, stars, day_offset, by="u") * (count - 1) + unverified

    result = run(
        query,
        make_burst("a", 0),
        make_burst("a", 30),
        make_burst("b", 0, 4),
        make_burst("b", 31),
    )
    assert_rows(
        result,
        [
            ("a", date_from_offset(0), 5, 0, 1, 1),
            ("b", date_from_offset(31), 5, 0, 1, 1),
        ],
    )


def test_best_reviews_are_ranked_by_numeric_votes_then_reviewer(run):
    result = run(
        products.controversy_best_reviews,
        make_review(stars=5, by="u", vote="999"),
        make_review(stars=5, by="v", vote="1,000", review_text="!"),
        make_review(stars=1, vote="many")
        + make_review(stars=1, by="w")
        + make_review(stars=3, vote="5,000"),
    )
    assert_rows(result, [("a", 5, 1000, "v", "!"), ("a", 1, 0, "w", None)])


def test_controversy_words_require_ten_reviews(run):
    result = run(
        products.controversy_words,
        make_review(stars=1, review_text="Öde, öde plot") * 8
        + make_review(stars=3, review_text="plot"),
        make_review(stars=5, review_text="öde2plot")
        + make_review(stars=5, review_text="ÖDE"),
        make_review(stars=5, review_text="") * 2 + make_review(stars=5),
    )
    assert_rows(result, [("öde", 8, 2, (9 / 10) / (3 / 6))])


def test_reviewer_profile_breaks_name_ties_lexicographically(run):
    result = run(
        reviewers.reviewer_profiles,
        make_rated_reviews("a", 5, 0, by="u", on=9, reviewer_name="ann")
        + make_review("b", by="u", reviewer_name=""),
        make_rated_reviews(None, 1, 3, by="u", on=2, reviewer_name="Ann")
        + make_review(None, by="v")
        + make_review(),
    )
    unnamed_profile = ("v", None, 0, 1, 0, None, None, None)
    assert_rows(
        result,
        [
            ("u", "Ann", 3, 5, 2, 3.0, date_from_offset(2), date_from_offset(9)),
            unnamed_profile,
        ],
    )


def test_cohort_retention_counts_reviewers_returning_after_inactive_year(run):
    reviews = (
        make_review(year="2000 2002", by="u"),
        make_review(year=2000, by="v") * 2,
        make_review(year=1999),
    )
    result = run(reviewers.reviewer_cohort_retention, *reviews)
    assert_rows(result, [(2000, 2000, 2, 1.0), (2000, 2002, 1, 0.5)])


def test_harshness_baseline_excludes_reviewers_own_ratings(run):
    reviews = (
        make_rated_reviews("a", 1, 2, by="u"),
        make_rated_reviews("a", 5, by="v"),
        make_rated_reviews("alone", 5, by="u"),
    )
    result = run(reviewers.reviewer_harshness, *reviews, make_rated_reviews("a", 3))
    assert_rows(result, [("u", 2, 1.5, 5.0, 3.5), ("v", 1, 5.0, 1.5, -3.5)])


def test_spree_requires_five_products_and_ends_after_one_inactive_day(run):
    spree = [make_review(asin, 5, on=i // 3, by="u") for i, asin in enumerate("abcdea")]
    below_threshold = [make_review(asin, on=3, by="u") for asin in "fghii"]
    assert_rows(
        run(reviewers.reviewer_sprees, *spree, *below_threshold),
        [("u", date_from_offset(0), date_from_offset(1), 5, 6, 6)],
    )


def test_bias_adjustment_runs_exactly_ten_iterations(run):
    reviews = make_review("a", 5, by="u") * 45, make_review("b", 1, by="v") * 45
    result = run(models.bias_adjusted_ratings, *reviews)
    # Each iteration gives effect = 0.9 * (2 - bias) and then bias = 0.9 * (2 - effect).
    effect = 18 / 19 + (1.8 - 18 / 19) * 0.81**9
    assert_rows(result, [("a", 45, 5.0, 3 + effect), ("b", 45, 1.0, 3 - effect)])


def test_sort_by_metric_breaks_ties_by_id_with_nulls_last(run):
    ratings = {"unrated": None, None: 2, "b": 2, "low": -1, "a": 2, "top": 5}
    result = run(
        basics.sort_by_metric, *(make_review(*item) for item in ratings.items())
    )
    assert [row.asin for row in result.collect()] == [
        "top",
        "a",
        "b",
        None,
        "low",
        "unrated",
    ]


def test_reviewer_lookup_requires_exact_id_match(run):
    def lookup_reviewer(spark, data_dir):
        return basics.named_reviewer_reviews(spark, data_dir, "u")

    result = run(
        lookup_reviewer,
        make_review(by="u") * 2,
        make_review(by="U"),
        make_review(by="u "),
        make_review(),
    )
    assert_rows(result.select("reviewer_id"), [("u",), ("u",)])
