"""Tokenizer file loading."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file on the submitting machine. Relative paths resolve to ``TOKENIZER_DIR``."""
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_bytes()
