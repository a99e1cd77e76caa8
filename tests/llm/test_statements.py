import duckdb
import pytest

from tests.comparing import assert_same_rows
from tickerloom.llm import queries, statements


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.exact_copies, statements.EXACT_DUPLICATES_SQL, id="exact_copies"
        ),
        pytest.param(
            queries.benchmark_overlap,
            statements.EXACT_BENCHMARK_OVERLAP_SQL,
            id="overlap",
        ),
        pytest.param(
            queries.near_copies, statements.NEAR_DUPLICATES_SQL, id="near_copies"
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(statement).to_arrow_table()
    assert_same_rows(query(spark, sample_dir).drop("n_near"), expected)
