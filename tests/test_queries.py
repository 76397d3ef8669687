"""Compare every query that has an exact result against its reference SQL."""

import pytest

from starshelf.queries import get_query_catalog, get_reference_sql
from tests.support import assert_matches_sql

EXACT_QUERIES = {
    name: query
    for name, query in get_query_catalog().items()
    if get_reference_sql(query)
}

pytestmark = pytest.mark.parametrize("query", EXACT_QUERIES.values(), ids=EXACT_QUERIES)


def test_matches_reference_sql_on_sample_tables(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, get_reference_sql(query))


def test_matches_reference_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, get_reference_sql(query))
