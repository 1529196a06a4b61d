"""Shared fixtures for the corpus operator tests: tokenizers and sample documents."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from plantroom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, read_table
from plantroom.llm.tokenizing import tokenizer_path


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def sample_documents(spark: SparkSession, sample_folder: str) -> DataFrame:
    return read_table(spark, sample_folder, "documents")
