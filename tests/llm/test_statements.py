"""Check that corpus queries with a SQL equivalent return the same rows in Spark and DuckDB."""

import duckdb
import pytest

from dockledger import crosscheck
from dockledger.llm import queries
from tests.support import to_multiset, collect_row_multiset


@pytest.mark.parametrize("query", [queries.line_dedup, queries.nearest_vectors])
def test_query_matches_duckdb_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(crosscheck.statement(query.__name__))
        result_df = query(spark, medium_dir)
        assert (result_df.columns, collect_row_multiset(result_df)) == (
            expected.columns,
            to_multiset(expected.fetchall()),
        )
