"""Locate tokenizer vocabulary files. The files are read on the driver."""

from __future__ import annotations

import os
from pathlib import Path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to ``filename`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename
