import os

import pytest
from turnout.llm.tokens import tokenizer_definition


@pytest.fixture(scope="session")
def tokenizer():
    return tokenizer_definition("word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Rows that repeat, have no id or no text, and columns named like those the operators make."""
    rows = [(None, "alpha beta gamma", 1), (None, "alpha beta gamma", 1), (5, "Alpha beta gamma", 2),
            (5, "Alpha beta gamma", 2), (6, None, None), (7, "", 3), (None, None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, row bigint").selectExpr(
        "*", "row AS doc", "row AS key", "text AS digest", "row AS run", "row AS id", "row AS kept",
        "text AS lang", "row AS fingerprint", "row AS score", "row AS words", "row AS matches")
