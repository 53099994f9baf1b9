"""Tests for catalog queries against reference SQL on realistic, edge-case and empty datasets."""

from orderwake.plans.catalog import QUERIES
from tests.compare import STATEMENTS, parametrize_queries


@parametrize_queries(STATEMENTS, ["small", "tangled", "empty"])
def test_query_matches_reference_sql(result):
    result.assert_matches_its_sql()


def test_every_sql_statement_has_registered_query():
    assert STATEMENTS.keys() <= QUERIES.keys()


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
