import os

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from platewatch.llm.queries import COUNTING_VOCABULARY, TRAINING_VOCABULARY
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def tokenizers() -> dict[str, Tokenizer]:
    names = COUNTING_VOCABULARY, TRAINING_VOCABULARY
    return {
        name: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
        for name in names
    }
