"""Read vocabulary files for byte-level BPE tokenizers. Their contents are shipped to executors with each task."""

from __future__ import annotations

import os
from pathlib import Path

FOLDER_VARIABLE = "TOKENIZER_DIR"


def read_vocabulary(path: str | None, default_name: str) -> str:
    """Read a local vocabulary file, defaulting to ``default_name`` under ``TOKENIZER_DIR``."""
    if path is None and FOLDER_VARIABLE not in os.environ:
        raise ValueError(
            f"Pass the path of {default_name}, or set {FOLDER_VARIABLE} to its folder."
        )
    return (
        Path(path) if path else Path(os.environ[FOLDER_VARIABLE], default_name)
    ).read_text(encoding="utf-8")


def byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Visible bytes keep their code points; the rest start at U+0100."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped_bytes = sorted(set(range(256)) - set(visible_bytes))
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(256 + index): byte for index, byte in enumerate(remapped_bytes)
    }
