"""Tests for reading JSON Lines dumps. The malformed lines are synthetic test data."""

import gzip
from starshelf.sources.schema_discovery import discover_schema
from starshelf.sources.tables import LINE_SCHEMA
from tests.support import assert_rows, make_df, make_line_records

DIRTY_DUMP = """\
{"reviewerID": "u1", "asin": "0001", "overall": 5.0, "style": {"Format:": " Ebook"}}
{"reviewerId": "u2", "asin": "0002", "overall": 4, "style": "plain", "image": 3}
not json

{"reviewerID": "u3", "overall": "five", "source": {"asin": "other"}, "asin": "0003"}\r
{"reviewerID": "u4", "asin": "0004", "overall": 1} and more
[{"reviewerID": "u5"}, {"reviewerID": "u6"}]
{"reviewerid": "u7", "asin": "\\u00e9\\n", "overall": "NaN"}
{"reviewerID": "u8", "asin": "00
"""


def test_schema_discovery_infers_types_from_json_literals(spark):
    lines = [
        '{"n": 1, "mixed": true, "empty": null, "list": [{"hidden": 1}]}',
        '{"n": 123456789012345678901234567890123456789012345, "mixed": {}}',
        '{"n": 5.0, "a": {"b": {"c": "12345678901234567890"}}, "a.b": {}}',
        '{"n": 1e2, "12345678901234567890": 1, "twice": 1, "twice": 2}',
        '{"n": null} tail',
        '{"n": null}, "x": {}',
        "[1]",
    ]
    assert_rows(
        discover_schema(make_df(spark, make_line_records(lines), LINE_SCHEMA)),
        [
            ("n", "integer", 2, "double"),
            ("n", "double", 2, "double"),
            ("mixed", "boolean", 1, "string"),
            ("mixed", "object", 1, "string"),
            ("empty", "null", 1, "string"),
            ("list", "array", 1, "array"),
            ("a", "object", 1, "object"),
            ("a.b", "object", 1, "object"),
            ("a.b.c", "string", 1, "string"),
            ("12345678901234567890", "integer", 1, "integer"),
            ("twice", "integer", 1, "integer"),
        ],
    )
