"""Where the test tables live: the folder named by ``TEST_DATA_DIR``."""

from __future__ import annotations

import os


def data_dir(name: str) -> str:
    """A folder of test tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
