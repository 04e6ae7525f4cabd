"""Where the test tables are: TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd."""

from __future__ import annotations

import os


def data_root(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
