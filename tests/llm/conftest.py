import pytest

from tests.llm.corpus import build_edge_case_documents, table


@pytest.fixture
def odd(spark):
    return table(spark, build_edge_case_documents())


@pytest.fixture
def empty(spark):
    return table(spark, [])
