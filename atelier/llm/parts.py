"""Tokenizer helpers: shipped tokenizer files and a cache of what each part of a text encodes to."""

from __future__ import annotations

import os
import re
from collections.abc import Callable

#: White space and the word after it. No token of a byte-level or SentencePiece vocabulary
#: crosses from a word into the white space behind it, so parts encode independently.
PARTS = re.compile(r"\s*\S+|\s+")

MAX_PARTS = 1_000_000
MAX_PART_CHARS = 64


class PartCache(dict):
    """Maps a part to ``encode(part)``, remembering short parts; emptied when it holds ``MAX_PARTS``."""

    def __init__(self, encode: Callable):
        super().__init__()
        self.encode = encode

    def __missing__(self, part: str):
        value = self.encode(part)
        if len(part) <= MAX_PART_CHARS:
            if len(self) >= MAX_PARTS:
                self.clear()
            self[part] = value
        return value


def read_model(name: str, path: str | None = None) -> bytes:
    """A tokenizer file's bytes, from ``path`` or by its name in the folder TOKENIZER_DIR names.

    Jobs read it where they are planned and send it to the tasks, so executors need no such folder.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def byte_values() -> dict[str, int]:
    """The character by which a byte-level vocabulary writes each byte: itself if printable, else one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
