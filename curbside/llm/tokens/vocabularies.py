"""Locate and read the vocabulary files of pretrained tokenizers."""

import os
from base64 import b64decode
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise RuntimeError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def read_token_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file with one Base64 token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(f"{path} does not rank every single byte")
    return ranks
