"""OLAP cube of review counts and ratings by year, format and verification status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.functions.dates import REPORT_YEARS, YearRange
from starshelf.functions.text import book_format
from starshelf.operators.periods import with_day

# Bit set in `subtotal` (the grouping ID) for each rolled-up dimension.
GROUPING_ID_BITS = {"year": 4, "format": 2, "verified": 1}
# Maps each year bitmask column to the `verified` value it covers.
VERIFIED_MASKS = {
    "verified_years": True,
    "unverified_years": False,
    "unknown_years": None,
}


def review_summary_cube(
    reviews: DataFrame, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Build the review cube. `subtotal` distinguishes rolled-up dimensions from actual nulls."""
    facts = with_day(reviews, years).withColumns(
        {"year": F.year("review_day"), "format": book_format()}
    )
    base_totals = facts.groupBy(*GROUPING_ID_BITS).agg(
        F.count("*").alias("reviews"), F.sum("overall").alias("points")
    )
    cube_totals = base_totals.cube(*GROUPING_ID_BITS).agg(
        F.grouping_id().cast("int").alias("subtotal"),
        F.sum("reviews").alias("reviews"),
        F.sum("points").alias("points"),
    )
    combined = cube_totals.unionByName(
        _distinct_id_counts(facts, years), allowMissingColumns=True
    )

    def sum_id_counts(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("ids")).otherwise(0)).alias(
            kind
        )

    return combined.groupBy("subtotal", *GROUPING_ID_BITS).agg(
        F.sum("reviews").alias("review_count"),
        sum_id_counts("reviewers"),
        sum_id_counts("products"),
        (F.sum("points") / F.sum("reviews")).alias("ratings"),
    )


def _distinct_id_counts(facts: DataFrame, years: YearRange) -> DataFrame:
    """Return partial counts (`ids`) that sum to each cube cell's distinct reviewers and products.

    A cube with two distinct counts shuffles 16 rows per review. Instead, encode each ID's years in
    a single row, with one bitmask per `verified` value. Rows are expanded into subtotals only after
    the ID is dropped, so tasks do not hold a copy of their IDs for each grouping set.
    """
    ids = F.stack(
        F.lit(2), F.lit("reviewers"), "reviewer_id", F.lit("products"), "asin"
    )
    year, verified = F.col("year"), F.col("verified")
    mask_aggs = [
        years.union(years.as_mask(F.when(verified.eqNullSafe(value), year))).alias(name)
        for name, value in VERIFIED_MASKS.items()
    ]
    per_format = (
        facts.select(*GROUPING_ID_BITS, ids.alias("kind", "id"))
        .filter(F.col("id").isNotNull())
        .groupBy("kind", "id", "format")
        .agg(*mask_aggs, years.union(years.as_mask(year)).alias("all_years"))
    )
    all_formats = per_format.groupBy("kind", "id").agg(
        *(
            years.union(F.col(name)).alias(name)
            for name in (*VERIFIED_MASKS, "all_years")
        )
    )

    def count_ids(id_masks: DataFrame, grouping_id: int) -> DataFrame:
        cells = [(grouping_id, value, name) for name, value in VERIFIED_MASKS.items()]
        cells.append((grouping_id + GROUPING_ID_BITS["verified"], None, "all_years"))
        fields = [field for *key, name in cells for field in (*map(F.lit, key), name)]
        stacked = F.stack(F.lit(len(cells)), *fields).alias(
            "subtotal", "verified", "mask"
        )
        masks = id_masks.select("kind", "format", stacked).filter(
            F.array_max("mask").isNotNull()
        )
        return masks.groupBy(*masks.columns).agg(F.count("*").alias("ids"))

    all_formats = all_formats.withColumn("format", F.lit(None).cast("string"))
    mask_counts = count_ids(per_format, 0).union(
        count_ids(all_formats, GROUPING_ID_BITS["format"])
    )
    year_or_all = F.explode(
        F.array_append(years.in_mask(F.col("mask")), F.lit(None).cast("int"))
    )
    year_bit = F.when(F.col("year").isNull(), GROUPING_ID_BITS["year"]).otherwise(0)
    yearly_counts = mask_counts.withColumn("year", year_or_all)
    return yearly_counts.withColumn("subtotal", F.col("subtotal") + year_bit)
