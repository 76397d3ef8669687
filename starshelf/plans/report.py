"""The review report: eight all-time and seven yearly analyses from one load of the reviews."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.analyses import leaderboards
from starshelf.analyses.totals import product_totals, reviewer_totals, with_product_url
from starshelf.functions.dates import REPORT_YEARS, YearRange
from starshelf.functions.text import PRODUCT_URL_PREFIX
from starshelf.operators.periods import fill_missing_years, with_year
from starshelf.sources.json_lines import read_dump
from starshelf.sources.scratch import materialize, materialize_as_parquet

# The only columns the report needs; style, text, summary and verified are pruned.
REPORT_COLUMNS = ("reviewer_id", "reviewer_name", "asin", "overall", "review_time")

# Columns that hold a section's primary metric. Each section has at most one of these.
METRIC_COLUMNS = (
    "total_reviews",
    "review_count",
    "users_review_number",
    "products_review_count",
    "number_of_five_stars",
    "number_of_one_stars",
    "ratings",
    "ratio",
)

Sections = dict[str, DataFrame]


@dataclass(frozen=True)
class ReportSettings:
    """Report configuration: year range, leaderboard sizes and product URL prefix."""

    years: YearRange = REPORT_YEARS
    all_time_places: int = leaderboards.ALL_TIME_TOP_K
    yearly_places: int = leaderboards.YEARLY_TOP_K
    pool_places: int = leaderboards.CANDIDATE_POOL_SIZE
    url_prefix: str = PRODUCT_URL_PREFIX


DEFAULT_SETTINGS = ReportSettings()


def build_report_from_dump(
    spark: SparkSession, dump_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> Sections:
    """Build all fifteen sections, keyed by name, parsing the JSON Lines directory only once."""
    return build_report_sections(read_dump(spark, dump_dir, REPORT_COLUMNS), settings)


def build_report_sections(
    reviews: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> Sections:
    """Build all fifteen sections, keyed by name, reading `reviews` only once."""
    reviews = materialize_as_parquet(reviews.select(*REPORT_COLUMNS), "slim-reviews")
    dated_reviews = with_year(reviews, settings.years)
    return build_all_time_sections(reviews, settings) | build_yearly_sections(
        dated_reviews, settings
    )


def build_all_time_sections(
    reviews: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> Sections:
    """Build the eight all-time sections, including reviews with no year in the report's range."""
    reviewers = materialize(reviewer_totals(reviews))
    products = materialize(product_totals(reviews))
    total_reviews = F.coalesce(F.sum("review_numbers"), F.lit(0))
    return {
        "total_review_count": products.agg(total_reviews.alias("total_reviews")),
        "top_reviewer_name": leaderboards.top_reviewer_name(reviews, reviewers),
        **_build_leaderboards(
            reviewers, products, settings.all_time_places, [], settings
        ),
    }


def build_yearly_sections(
    dated_reviews: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> Sections:
    """Build the seven yearly sections from reviews that already have a `year` column."""
    reviewers = materialize(reviewer_totals(dated_reviews, ["year"]))
    products = materialize(product_totals(dated_reviews, ["year"]))
    yearly_counts = products.groupBy("year").agg(
        F.sum("review_numbers").alias("review_count")
    )
    yearly_leaderboards = _build_leaderboards(
        reviewers, products, settings.yearly_places, ["year"], settings
    )
    return {
        "yearly_review_counts": fill_missing_years(
            yearly_counts, ["review_count"], settings.years
        ),
        **{f"yearly_{name}": df for name, df in yearly_leaderboards.items()},
    }


def _build_leaderboards(
    reviewers: DataFrame,
    products: DataFrame,
    k: int,
    by: Sequence[str],
    settings: ReportSettings,
) -> Sections:
    pool_size = settings.pool_places
    product_leaderboards = {
        "most_reviewed_products": leaderboards.most_reviewed_products(products, k, by),
        "most_five_star_products": leaderboards.most_five_star_products(
            products, k, by
        ),
        "most_one_star_products": leaderboards.most_one_star_products(products, k, by),
        "top_rated_products": leaderboards.top_rated_products(
            products, k, by, pool_size
        ),
        "controversial_products": leaderboards.controversial_products(products, k, by),
    }
    return {
        "top_reviewers": leaderboards.top_reviewers(reviewers, k, by),
        **{
            name: with_product_url(df, settings.url_prefix)
            for name, df in product_leaderboards.items()
        },
    }


def union_sections(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Union sections into one table of `section`, `year`, `rank`, `item_id`, `label`, `metric`."""
    return reduce(
        DataFrame.union, (_normalize_section(*section) for section in sections.items())
    )


def _normalize_section(name: str, section: DataFrame) -> DataFrame:
    available_columns = set(section.columns)

    def resolve_column(*candidates: str, default: int | None = None) -> Column:
        return next(
            (F.col(column) for column in candidates if column in available_columns),
            F.lit(default),
        )

    return section.select(
        F.lit(name).alias("section"),
        resolve_column("year").cast("int").alias("year"),
        resolve_column("rank", default=1).alias("rank"),
        resolve_column("reviewer_id", "asin").cast("string").alias("item_id"),
        resolve_column("product_url", "reviewer_name").cast("string").alias("label"),
        resolve_column(*METRIC_COLUMNS).cast("double").alias("metric"),
    )
