"""Column expressions for star ratings: the three star buckets, mean rating and controversy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOWEST_STARS = 1
HIGHEST_STARS = 5
MIDDLE_STARS = (LOWEST_STARS + HIGHEST_STARS) / 2
WHOLE_STARS = tuple(range(LOWEST_STARS, HIGHEST_STARS + 1))
STAR_BUCKETS = ("five", "one", "other")
STAR_COUNT_COLUMNS = ("five_stars", "one_stars", "other_points")


def has_stars(stars: float) -> Column:
    """Check whether the rating equals `stars`."""
    return F.col("overall") == float(stars)


def is_extreme() -> Column:
    """Check whether the rating is one or five stars; null for unrated reviews."""
    return F.col("overall").isin(float(LOWEST_STARS), float(HIGHEST_STARS))


def is_other_rating() -> Column:
    """Check whether the rating is neither one nor five stars, including values like 0 or 4.5."""
    return ~is_extreme()


def is_on_scale() -> Column:
    """Check whether the rating is between one and five stars, inclusive."""
    return F.col("overall").between(float(LOWEST_STARS), float(HIGHEST_STARS))


def clip_to_scale(stars: Column) -> Column:
    """Clip a predicted rating to the range of one to five stars."""
    return F.greatest(
        F.lit(float(LOWEST_STARS)), F.least(F.lit(float(HIGHEST_STARS)), stars)
    )


def star_bucket() -> Column:
    """Return the rating's bucket ('five', 'one' or 'other'), or null for unrated reviews."""
    return (
        F.when(has_stars(5), "five")
        .when(has_stars(1), "one")
        .when(is_other_rating(), "other")
    )


def star_counts() -> list[Column]:
    """Return aggregate expressions that count all three star buckets in one pass."""
    return [
        F.count_if(has_stars(5)).alias("five_stars"),
        F.count_if(has_stars(1)).alias("one_stars"),
        F.count_if(is_other_rating()).alias("other_points"),
    ]


def mean_rating(
    sum_col: str = "total_points", count_col: str = "review_numbers"
) -> Column:
    """Return the mean rating. Unrated reviews count only in the denominator, lowering the mean."""
    return F.try_divide(sum_col, count_col)


def is_controversial() -> Column:
    """Check whether five-star and one-star counts each exceed a nonzero count of other ratings."""
    other_count = F.col("other_points")
    return (other_count > 0) & (F.least("five_stars", "one_stars") > other_count)


def controversy_ratio() -> Column:
    """Return the ratio of five-star and one-star ratings combined to all other ratings."""
    return F.try_divide(F.col("five_stars") + F.col("one_stars"), "other_points")
