import os
from pathlib import Path

import pytest

from tests.llm.support import make_corpus, edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(make_corpus(spark, edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_corpus(spark, [])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])
