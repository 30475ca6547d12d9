"""Where the tests find their tables."""

import os
from pathlib import Path


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return Path(os.environ["TEST_DATA_DIR"])
