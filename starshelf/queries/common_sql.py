"""Common table expressions (CTEs) and SQL fragments shared by the reference queries."""


def yearly_cte(table: str = "reviews") -> str:
    """Build the `yearly` CTE, joining each row to every year found in its `review_time` string."""
    return f"""
    years AS (SELECT range::INT AS year FROM range(1996, 2019)),
    yearly AS (SELECT * FROM years JOIN {table} ON contains(review_time, year::VARCHAR))"""


DATED_CTE = """
    dated AS (
        SELECT *, DATE '1970-01-01' + (unix_review_time // 86400)::INT AS review_day
        FROM reviews
        WHERE unix_review_time >= epoch(DATE '1996-01-01')
          AND unix_review_time < epoch(DATE '2019-01-01'))"""

EDGES_CTE = """
    edges AS MATERIALIZED (
        SELECT DISTINCT reviewer_id, asin FROM reviews
        WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL)"""

STAR_COUNTS = """
    count(*) FILTER (overall = 5) AS five_stars,
    count(*) FILTER (overall = 1) AS one_stars,
    count(*) FILTER (overall NOT IN (1, 5)) AS other_points"""

IS_CONTROVERSIAL = (
    "other_points >= 1 AND five_stars > other_points AND one_stars > other_points"
)

PRODUCT_URL = "'https://books.example/dp/' || asin AS product_url"

PARSED_LINES_CTE = r"""
    documents AS (
        SELECT line_id, file_name, regexp_full_match(raw_line, '[\s\v\pZ]*') AS is_blank,
            CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{')
                THEN raw_line::JSON END AS doc
        FROM review_lines),
    parsed_lines AS (
        SELECT line_id, file_name, is_blank, doc IS NOT NULL AS is_object,
            coalesce(doc ->> 'reviewerID', doc ->> 'reviewerId') AS reviewer_id,
            doc ->> 'reviewerName' AS reviewer_name,
            doc ->> 'asin' AS asin,
            CASE WHEN json_type(doc, 'overall') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (doc ->> 'overall')::DOUBLE END AS overall,
            doc ->> 'reviewTime' AS review_time,
            CASE WHEN json_type(doc, 'unixReviewTime') IN ('BIGINT', 'UBIGINT')
                THEN (doc ->> 'unixReviewTime')::BIGINT END AS unix_review_time,
            doc ->> 'vote' AS vote,
            CASE WHEN json_type(doc, 'image') = 'ARRAY'
                THEN (doc -> 'image')::VARCHAR[] END AS image,
            doc ->> '/style/Format:' AS format,
            doc ->> '/style/Edition:' AS edition,
            doc ->> 'reviewText' AS review_text,
            doc ->> 'summary' AS summary,
            CASE WHEN json_type(doc, 'verified') = 'BOOLEAN'
                THEN (doc ->> 'verified')::BOOLEAN END AS verified
        FROM documents),
    dump AS MATERIALIZED (
        SELECT * EXCLUDE (line_id, file_name, is_blank, is_object) FROM parsed_lines
        WHERE NOT is_blank)"""
