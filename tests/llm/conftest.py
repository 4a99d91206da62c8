from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from quayside.functions.joins import HOT_KEY_ROWS_SETTING
from quayside.llm.tokenizer import DEFAULT_VOCABULARY
from quayside.session import session_settings
from tests.support import sample_extract


@pytest.fixture(scope="session")
def sample():
    return sample_extract("sf0.01")


@pytest.fixture(scope="session")
def vocabulary_file():
    assert (
        "TOKENIZER_DIR" in os.environ
    ), f"Set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}"
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


@pytest.fixture(scope="session")
def encode(vocabulary_file):
    tokenizer = Tokenizer.from_file(str(vocabulary_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths on small data: shuffle joins and separate handling of hot keys."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        HOT_KEY_ROWS_SETTING: "20",
    }
    with session_settings(spark, settings):
        yield
