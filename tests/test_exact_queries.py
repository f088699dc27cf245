"""Compare each exact query with its reference SQL on generated, edge-case and empty tables."""

import pytest

from tests.comparing import assert_matches_sql
from tests.concurrency import submit_selected_cases
from trendlens.catalog import named_queries
from trendlens.statements import load_statement, statement_names

EXACT_QUERIES = [name for name in named_queries() if name in statement_names()]


@pytest.fixture(scope="module")
def comparisons(request, spark, medium_dir, odd_dir, empty_dir):
    data_dirs = {"generated": medium_dir, "odd": odd_dir, "empty": empty_dir}

    def compare(name: str, tables: str) -> None:
        result_df = named_queries()[name](spark, data_dirs[tables])
        assert_matches_sql(result_df, data_dirs[tables], load_statement(name))

    yield from submit_selected_cases(request, test_query_matches_its_statement, compare)


@pytest.mark.parametrize("tables", ["generated", "odd", "empty"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_its_statement(comparisons, name, tables):
    comparisons[name, tables].result()
