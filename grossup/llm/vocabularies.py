"""Locate and read tokenizer files. They are read once on the driver and then broadcast."""

import os
from pathlib import Path

from grossup.errors import SettingsError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 << 20


def read_vocabulary(path: str | None, default_name: str) -> str:
    """Return the contents of ``path`` or, if no path is given, of ``default_name`` in ``$TOKENIZER_DIR``."""
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise SettingsError(
            f"give the tokenizer's path, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {default_name}"
        )
    file = Path(path) if path else Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    if file.stat().st_size > MAX_FILE_BYTES:
        raise SettingsError(
            f"{file} is too large to be a tokenizer that every task can hold"
        )
    return file.read_text(encoding="utf-8")
