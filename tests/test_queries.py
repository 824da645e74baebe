"""Tests that every catalog query handles empty input and is documented in the README."""

from pathlib import Path

import pytest

from kerbside.catalog import QUERIES
from kerbside.crosscheck import has_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]


@pytest.mark.query_on("empty")
@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(name, result):
    assert result.num_rows == 0


def test_readme_documents_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name, query in QUERIES.items()
        if f"`{name}` | {query.__doc__}" not in readme
    ] == []
