"""Tables that are bootstrapped from the archive and updated incrementally from deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.analyses.totals import merge_product_totals, product_totals
from starshelf.functions.dates import REPORT_YEARS, YearRange
from starshelf.operators.periods import with_year
from starshelf.sources.versioned import MergeOnReadTable


def latest_reviews(versions: DataFrame) -> DataFrame:
    """Return the latest review per reviewer and product, breaking ties by highest `delivery_id`."""
    latest = F.max(F.struct("unix_review_time", "delivery_id", "overall"))
    valid_versions = versions.filter(
        F.col("reviewer_id").isNotNull() & F.col("asin").isNotNull()
    )
    return valid_versions.groupBy("reviewer_id", "asin").agg(
        *(
            latest[name].alias(name)
            for name in ("overall", "unix_review_time", "delivery_id")
        )
    )


class CurrentReviews:
    """A table of the latest review per reviewer and product.

    The latest version is kept regardless of source, so duplicate or out-of-order batches are safe.
    """

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self.table = MergeOnReadTable(
            spark, table_dir, ["reviewer_id", "asin"], latest_reviews
        )

    def load_archive(self, reviews: DataFrame) -> None:
        """Bootstrap the table from the archive if it does not already exist."""
        if not self.table.exists():
            archived_reviews = reviews.withColumn(
                "delivery_id", F.lit(None).cast("long")
            )
            self.table.replace(latest_reviews(archived_reviews))

    def merge(self, deliveries: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch of new and updated reviews."""
        self.table.merge(latest_reviews(deliveries), batch_id)


class YearlyProductTotals:
    """A table of totals per year and product, used by the yearly leaderboards.

    Each batch is committed together with its id, so retrying after a failure is idempotent.
    """

    def __init__(
        self, spark: SparkSession, table_dir: str, years: YearRange = REPORT_YEARS
    ) -> None:
        self.table = MergeOnReadTable(
            spark,
            table_dir,
            ["year", "asin"],
            lambda df: merge_product_totals(df, ["year"]),
        )
        self._years = years

    def load_archive(self, reviews: DataFrame) -> None:
        """Bootstrap the table from the archive if it does not already exist."""
        if not self.table.exists():
            self.table.replace(self._totals(reviews))

    def merge(self, deliveries: DataFrame, batch_id: int) -> None:
        """Add reviews, including late arrivals, to the totals for their date strings' years."""
        self.table.merge(self._totals(deliveries), batch_id)

    def _totals(self, reviews: DataFrame) -> DataFrame:
        return product_totals(with_year(reviews, self._years), ["year"])
