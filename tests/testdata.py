"""Where the test tables are: TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd."""

import os

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)
