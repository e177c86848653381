"""Tokenizer file lookup and helpers shared by the tokenizer operators."""

import os
import unicodedata
from collections.abc import Callable
from functools import cache
from pathlib import Path
from typing import Any

from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_FILE_BYTES = 64 << 20
MAX_CACHE_ENTRIES = 340_000
MAX_CACHE_KEY_LENGTH = 64

# Pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte-level vocabularies map printable bytes to themselves and all others to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {
    256 + index: byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a local tokenizer file to the executors. Raise ``ValueError`` if it exceeds ``MAX_FILE_BYTES``."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def token_bytes(spelling: str) -> bytes:
    """Decode a byte-level vocabulary entry to its raw bytes."""
    return spelling.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def is_unicode_stable(text: str) -> bool:
    """Return whether ``text`` is guaranteed to normalize and split identically across Unicode versions."""
    return text.isascii() or all(map(_is_stable_character, set(text)))


@cache
def _is_stable_character(character: str) -> bool:
    """Return whether a character is assigned and is a symbol, punctuation or in the same category as in Unicode 3.2."""
    category = unicodedata.category(character)
    return category != "Cn" and (
        category[0] in "SP" or category == unicodedata.ucd_3_2_0.category(character)
    )


class BoundedCache(dict):
    """Memoization cache that stores only short keys and is cleared when full to bound memory use."""

    def __init__(
        self, compute: Callable[[Any], Any], max_entries: int = MAX_CACHE_ENTRIES
    ) -> None:
        super().__init__()
        self._compute = compute
        self._max_entries = max_entries

    def __missing__(self, key: str | tuple) -> Any:
        if len(self) >= self._max_entries:
            self.clear()
        result = self._compute(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            self[key] = result
        return result
