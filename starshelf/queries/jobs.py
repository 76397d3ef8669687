"""Queries that run a batch job in a new shared scratch directory and read back its output."""

from pyspark.sql import DataFrame, SparkSession

from starshelf.functions.dates import REPORT_YEARS
from starshelf.plans import backfill, export, layouts, report, validation
from starshelf.plans.incremental import CurrentReviews, YearlyProductTotals
from starshelf.queries import boards
from starshelf.queries.common_sql import PARSED_LINES_CTE, STAR_COUNTS, yearly_cte
from starshelf.sources.inference import scalar_values
from starshelf.sources.json_lines import load_undeclared, read_dump, unpack_dump
from starshelf.sources.schema_discovery import discover_schema
from starshelf.sources.scratch import scratch_path
from starshelf.sources.tables import read_feed, read_lines, read_reviews
from starshelf.streaming.replay import split_into_ordered_batches


def _unpack_dump(spark: SparkSession, data_dir: str) -> str:
    dump_dir = scratch_path(spark, "dump")
    unpack_dump(read_lines(spark, data_dir), dump_dir)
    return dump_dir


def _section_sql(
    name: str,
    sql: str,
    metric: str,
    item_id: str = "NULL",
    label: str = "NULL",
    rank: str = "1",
) -> str:
    year = "year" if name.startswith("yearly_") else "NULL"
    return f"""
    SELECT '{name}' AS section, {year}::INT AS year, {rank}::INT AS rank,
        {item_id}::VARCHAR AS item_id, {label}::VARCHAR AS label, {metric}::DOUBLE AS metric
    FROM ({sql})"""


def _leaderboard_sections_sql(prefix: str) -> list[str]:
    columns_by_section = {
        "top_reviewers": ("users_review_number", "reviewer_id", "NULL"),
        "most_reviewed_products": ("products_review_count", "asin", "product_url"),
        "most_five_star_products": ("number_of_five_stars", "asin", "product_url"),
        "most_one_star_products": ("number_of_one_stars", "asin", "product_url"),
        "top_rated_products": ("ratings", "asin", "product_url"),
        "controversial_products": ("ratio", "asin", "product_url"),
    }
    return [
        _section_sql(
            prefix + name,
            getattr(boards, f"{prefix}{name}_sql".upper()),
            *columns,
            "rank",
        )
        for name, columns in columns_by_section.items()
    ]


_ALL_TIME_SECTIONS = [
    _section_sql("total_review_count", boards.TOTAL_REVIEW_COUNT_SQL, "total_reviews"),
    _section_sql(
        "top_reviewer_name",
        boards.TOP_REVIEWER_NAME_SQL,
        "NULL",
        "reviewer_id",
        "reviewer_name",
    ),
    *_leaderboard_sections_sql(""),
]
_YEARLY_SECTIONS = [
    _section_sql(
        "yearly_review_counts", boards.YEARLY_REVIEW_COUNTS_SQL, "review_count"
    ),
    *_leaderboard_sections_sql("yearly_"),
]


def full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight all-time and seven yearly analyses on the raw dump and union the results."""
    return report.union_sections(
        report.build_report_from_dump(spark, _unpack_dump(spark, data_dir))
    )


FULL_REPORT_SQL = f"""
    WITH {PARSED_LINES_CTE}, reviews AS (FROM dump)
    {" UNION ALL ".join(_ALL_TIME_SECTIONS + _YEARLY_SECTIONS)}"""


def yearly_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the first half of the years, resume over the full range and return the report."""
    reviews = read_reviews(spark, data_dir)
    report_dir = scratch_path(spark, "yearly-report")
    first_year = REPORT_YEARS.first
    last_year = REPORT_YEARS.last
    backfill.backfill_yearly_report(
        reviews, report_dir, first_year, (first_year + last_year) // 2
    )
    backfill.backfill_yearly_report(reviews, report_dir, first_year, last_year)
    return backfill.read_yearly_report(spark, report_dir)


YEARLY_REPORT_BACKFILL_SQL = " UNION ALL ".join(_YEARLY_SECTIONS)


def read_reviews_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw dump into typed reviews, flattening `style` into format and edition columns."""
    reviews = read_dump(spark, _unpack_dump(spark, data_dir))
    return reviews.select(
        *("style.*" if name == "style" else name for name in reviews.columns)
    )


READ_REVIEWS_JSON_SQL = f"WITH {PARSED_LINES_CTE} FROM dump"


def infer_review_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw dump's fields with their observed and inferred JSON types."""
    return discover_schema(read_lines(spark, data_dir))


INFER_REVIEW_SCHEMA_SQL = f"""
    WITH RECURSIVE {PARSED_LINES_CTE},
    fields AS (
        SELECT line_id, NULL::VARCHAR AS field, doc AS value FROM documents WHERE doc IS NOT NULL
        UNION ALL
        SELECT line_id, concat_ws('.', field, member.key), member.value
        FROM (FROM fields WHERE json_type(value) = 'OBJECT') AS parent,
            json_each(parent.value) AS member),
    typed AS (
        SELECT line_id, field,
            CASE coalesce(json_type(value), 'NULL')
                WHEN 'VARCHAR' THEN 'string'
                WHEN 'BIGINT' THEN 'integer'
                WHEN 'UBIGINT' THEN 'integer'
                ELSE lower(coalesce(json_type(value), 'NULL')) END AS json_type
        FROM fields WHERE field IS NOT NULL),
    declared AS (
        SELECT field,
            list(DISTINCT json_type ORDER BY json_type) FILTER (json_type <> 'null') AS seen
        FROM typed GROUP BY field)
    SELECT field, json_type, count(DISTINCT line_id) AS line_count,
        CASE WHEN len(seen) = 1 THEN seen[1] WHEN seen = ['double', 'integer'] THEN 'double'
            ELSE 'string' END AS inferred_type
    FROM typed JOIN declared USING (field) GROUP BY ALL"""


def load_undeclared_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw dump into a slim table with an inferred schema and return its scalar values."""
    table = load_undeclared(
        read_lines(spark, data_dir), scratch_path(spark, "undeclared")
    )
    return scalar_values(table)


LOAD_UNDECLARED_DUMP_SQL = f"""
    WITH RECURSIVE {PARSED_LINES_CTE},
    nodes AS (
        SELECT line_id, NULL::VARCHAR AS field, '' AS path, '' AS spelling, doc AS value
        FROM documents
        UNION ALL
        SELECT line_id, concat_ws('.', field, lower(member.key)),
            parent.path || '.' || if(json_type(parent.value) = 'ARRAY', '', lower(member.key)),
            member.key, member.value
        FROM (FROM nodes WHERE json_type(value) IN ('OBJECT', 'ARRAY')) AS parent,
            json_each(parent.value) AS member
        WHERE field IS NOT NULL
            OR lower(member.key) NOT IN ('style', 'reviewtext', 'summary', 'verified')),
    containers AS (
        SELECT path FROM nodes WHERE json_type(value) <> 'NULL' GROUP BY path
        HAVING list(DISTINCT json_type(value)) IN (['OBJECT'], ['ARRAY'])),
    scalars AS (
        SELECT line_id, field, spelling,
            -- DuckDB respells a number like 4e0, so it is looked up in the line.
            if(json_type(value) = 'DOUBLE',
                regexp_extract(doc, regexp_escape(spelling) || '": *([-+.eE0-9]+)', 1),
                value ->> '$') AS written,
            CASE WHEN bool_and(json_type(value) LIKE '%BIGINT') OVER same THEN 'bigint'
                WHEN bool_and(json_type(value) SIMILAR TO 'U?BIGINT|DOUBLE') OVER same THEN 'double'
                WHEN bool_and(json_type(value) = 'BOOLEAN') OVER same THEN 'boolean'
                ELSE 'string' END AS stored_type
        FROM nodes JOIN documents USING (line_id)
        WHERE json_type(value) <> 'NULL' AND path NOT IN (FROM containers)
            AND regexp_replace(path, '[.][^.]*$', '') IN (FROM containers)
        WINDOW same AS (PARTITION BY path))
    SELECT line_id, field, stored_type,
        if(stored_type IN ('bigint', 'double'), written::DOUBLE, NULL) AS number_value,
        if(stored_type IN ('bigint', 'double'), NULL, written) AS text_value
    FROM scalars QUALIFY row_number() OVER (PARTITION BY line_id, field ORDER BY spelling) = 1"""


def export_top_reviewers_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw dump's ten most active reviewers to JSON Lines and read them back."""
    reviews = read_dump(spark, _unpack_dump(spark, data_dir), ["reviewer_id"])
    output_dir = scratch_path(spark, "export")
    export.export_top_reviewers(reviews, output_dir)
    return export.read_top_reviewers(spark, output_dir)


EXPORT_TOP_REVIEWERS_JSON_SQL = f"""
    WITH {PARSED_LINES_CTE}, reviews AS (FROM dump)
    SELECT reviewer_id, users_review_number FROM ({boards.TOP_REVIEWERS_SQL})"""


def load_validated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw dump into accepted and quarantine tables and return each line's status."""
    return validation.load_validated(
        read_lines(spark, data_dir), scratch_path(spark, "validated")
    )


LOAD_VALIDATED_REVIEWS_SQL = f"""
    WITH {PARSED_LINES_CTE}, {yearly_cte("parsed_lines")}
    SELECT line_id, file_name,
        CASE WHEN is_blank THEN 'blank'
            WHEN NOT is_object THEN 'malformed'
            WHEN coalesce(reviewer_id, '') = '' THEN 'no_reviewer'
            WHEN coalesce(asin, '') = '' THEN 'no_product'
            WHEN (overall BETWEEN 1 AND 5) IS NOT TRUE THEN 'bad_rating'
            WHEN line_id NOT IN (SELECT line_id FROM yearly) THEN 'no_year'
            ELSE 'accepted' END AS status
    FROM parsed_lines"""


def slim_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the reviews without their large columns for reuse across analyses."""
    return layouts.materialize_slim_reviews(read_reviews(spark, data_dir))


SLIM_REVIEWS_SQL = (
    "SELECT * EXCLUDE (style, review_text, summary, verified) FROM reviews"
)


def reviews_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews partitioned by year and read them back."""
    table_dir = scratch_path(spark, "by-year")
    layouts.write_by_year(read_reviews(spark, data_dir), table_dir)
    return layouts.read_by_year(spark, table_dir)


REVIEWS_BY_YEAR_SQL = f"""
    WITH {yearly_cte()}
    SELECT year, reviewer_id, reviewer_name, asin, overall, review_time FROM yearly"""


def split_reviews_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rated reviews partitioned by star bucket (five, one, other) and read them back."""
    table_dir = scratch_path(spark, "by-stars")
    layouts.write_by_stars(read_reviews(spark, data_dir), table_dir)
    return layouts.read_by_stars(spark, table_dir)


SPLIT_REVIEWS_BY_STARS_SQL = """
    SELECT CASE overall WHEN 5 THEN 'five' WHEN 1 THEN 'one' ELSE 'other' END AS star_bucket,
        reviewer_id, asin, overall, review_time
    FROM reviews WHERE overall IS NOT NULL"""


def _run_incremental_job(
    job: CurrentReviews | YearlyProductTotals, spark: SparkSession, data_dir: str
) -> DataFrame:
    job.load_archive(read_reviews(spark, data_dir))
    for batch_id, batch in enumerate(
        split_into_ordered_batches(read_feed(spark, data_dir), "received_at")
    ):
        job.merge(batch, batch_id)
    return job.table.read()


def upsert_current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in batches and return the latest review per reviewer and product."""
    job = CurrentReviews(spark, scratch_path(spark, "current-reviews"))
    return _run_incremental_job(job, spark, data_dir)


UPSERT_CURRENT_REVIEWS_SQL = """
    SELECT reviewer_id, asin, overall, unix_review_time, delivery_id
    FROM (FROM reviews UNION ALL BY NAME FROM review_feed)
    WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY reviewer_id, asin
        ORDER BY unix_review_time DESC NULLS LAST, delivery_id DESC NULLS LAST,
            overall DESC NULLS LAST) = 1"""


def refresh_yearly_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed in batches and return the updated totals per year and product."""
    job = YearlyProductTotals(spark, scratch_path(spark, "yearly-product-totals"))
    return _run_incremental_job(job, spark, data_dir)


REFRESH_YEARLY_PRODUCT_STATS_SQL = f"""
    WITH known AS (FROM reviews UNION ALL BY NAME FROM review_feed), {yearly_cte("known")}
    SELECT year, asin, count(*) AS review_numbers, sum(overall) AS total_points, {STAR_COUNTS}
    FROM yearly GROUP BY year, asin"""
