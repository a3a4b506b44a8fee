"""Shared DataFrame and tokenizer fixtures for the corpus tests."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from reelmart.llm.tokens.encoder import BYTE_BPE_FILE, Encoder, tokenizer_path
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return with_conflicting_columns(
        table(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
    )


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return table(spark, [], DOCUMENTS_SCHEMA)


@pytest.fixture
def encoder() -> Encoder:
    return Encoder(tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes the full text and appends the EOS token id."""
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
