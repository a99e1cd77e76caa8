import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import edge_case_rows, documents
from tickerloom.llm.queries import read_table


@pytest.fixture(scope="session")
def awkward_documents(spark: SparkSession) -> DataFrame:
    return documents(spark, edge_case_rows())


@pytest.fixture(scope="session")
def no_documents(spark: SparkSession) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_documents(spark: SparkSession, sample_dir: str) -> DataFrame:
    return read_table(spark, sample_dir, "documents")
