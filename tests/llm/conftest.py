import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")
