import duckdb
import pytest

from cuadre.llm.queries import exact_copies, near_duplicate_groups
from cuadre.sql import equivalent_sql
from tests.support import assert_rows_equal, get_data_folder


@pytest.mark.parametrize("query", [exact_copies, near_duplicate_groups])
def test_query_matches_equivalent_sql(spark, query):
    folder = get_data_folder("sf0.01")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        expected = connection.sql(equivalent_sql(query))
        result_df = query(spark, folder)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())
