"""Published byte-level vocabularies, read from files of base64 tokens and their ranks."""

import base64
import os
from pathlib import Path

DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex: splits text into words that are then encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load the token-to-rank mapping. A token's rank is also its id.

    The default file is read from the directory in the `TOKENIZER_DIR` environment variable. Only
    the driver reads it.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    entries = (line.split() for line in file.read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{file} is not byte-level: it lacks some single bytes")
    return ranks
