import os

import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Makes a documents table from (doc_id, text) rows; its other columns hold fixed values."""

    def make(*rows):
        schema = "doc_id long, text string, lang string, source string, n_chars long"
        return spark.createDataFrame([(i, t, "en", "site", len(t or "")) for i, t in rows], schema)

    return make


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
