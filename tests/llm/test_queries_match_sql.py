import duckdb
import pytest

from ledgerspark.llm import queries, queries_sql
from ledgerspark.sources.datasets import table_path
from tests.support.comparing import assert_same_rows


@pytest.mark.parametrize("name", [name for name in vars(queries_sql) if name.isupper()])
def test_query_matches_reference_sql(spark, medium_data, name):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(medium_data, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(getattr(queries_sql, name)).to_arrow_table()
    assert_same_rows(
        getattr(queries, name.lower())(spark, medium_data).toArrow(), expected
    )
    assert any(expected["n_removed"].to_pylist())
