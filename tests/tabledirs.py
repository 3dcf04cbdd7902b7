"""Where the generated test tables live: the folder named by TEST_DATA_DIR holds one folder per scale."""

from __future__ import annotations

import os


def tables(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
