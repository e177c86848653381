"""Byte-pair encoding (BPE) and decoding. The encoder uses dynamic programming over prefixes.

A token sequence is a valid encoding if and only if every adjacent pair is *compatible*: encoding the pair's bytes
produces the same two tokens (van Antwerpen and Neubeck, 2024). Each word prefix therefore has a unique last token:
the vocabulary suffix that is compatible with the last token of the preceding prefix. This avoids replaying merges.

Token ids are stored as ``binary``, four little-endian bytes each, matching the layout that trainers memory-map.
"""

import json
import math
import struct
import unicodedata
from collections.abc import Callable
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulseframe.llm.arrays import TextBytes, list_array
from pulseframe.llm.batches import Columns, with_derived_columns
from pulseframe.llm.documents import sanitize_text
from pulseframe.llm.vocabularies import (
    BYTE_LEVEL_PATTERN,
    BoundedCache,
    broadcast_file,
    is_unicode_stable,
    token_bytes,
)
from pulseframe.operators.reshape import ensure_min_partitions

# The automaton maps each byte to the code point of the same value, plus this offset for an end-of-word byte.
WORD_END = 256


def encode(docs_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize each full ``text`` into ``ids``, matching the tokenizers library without adding special tokens.

    Null or empty text produces no ids. Rows are encoded independently, without a shuffle, so duplicates are
    preserved. An existing ``ids`` column is replaced; other columns pass through.
    """
    text_col = sanitize_text()
    return _with_codec(
        ensure_min_partitions(docs_df),
        text_col,
        tokenizer_file,
        lambda codec, batch: [codec.encode(batch)],
        "ids binary",
    )


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``ids`` into ``decoded``, keeping special tokens. Null is treated as empty, and unknown ids are skipped."""
    ids_col = F.coalesce("ids", F.lit(b""))
    return _with_codec(
        encoded_df,
        ids_col,
        tokenizer_file,
        lambda codec, batch: [codec.decode(batch)],
        "decoded string",
    )


def round_trip(docs_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in the same Python worker."""

    def encode_and_decode(codec: Codec, texts: pa.Array) -> Columns:
        ids = codec.encode(texts)
        return ids, codec.decode(ids)

    return _with_codec(
        ensure_min_partitions(docs_df),
        sanitize_text(),
        tokenizer_file,
        encode_and_decode,
        "ids binary, decoded string",
    )


def _with_codec(
    df: DataFrame,
    input_col: Column,
    tokenizer_file: str,
    func: Callable[["Codec", pa.Array], Columns],
    schema: str,
) -> DataFrame:
    definition = broadcast_file(df.sparkSession, tokenizer_file)
    return with_derived_columns(
        df, input_col, lambda batch: func(_load_codec(definition.value), batch), schema
    )


class PrefixEncoder:
    """Encodes single words with the ``model`` section of a byte-level BPE tokenizer file."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        self._end_suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merged_tokens = {left + right for left, right in merges}
        base_tokens = [
            token
            for token in vocabulary
            if len(token.removesuffix(self._end_suffix)) == 1
        ]
        if any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ) or len(merged_tokens) < len(merges):
            raise ValueError("Only plain BPE with one merge per token is supported")
        if len(base_tokens) != (512 if self._end_suffix else 256):
            raise ValueError("The vocabulary isn't byte-level")

        self._rank_of_pair = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._origin = {vocabulary[token]: (-1, None, None) for token in base_tokens}
        for ((left, right), rank), token_pair in zip(
            self._rank_of_pair.items(), merges
        ):
            # A token is unreachable if an earlier merge crosses the boundary between its two halves.
            if (
                left in self._origin
                and right in self._origin
                and self._stay_apart(left, right, rank)
            ):
                self._origin[vocabulary["".join(token_pair)]] = (rank, left, right)

        self._suffixes = ahocorasick.Automaton()
        for token, token_id in vocabulary.items():
            if token_id in self._origin:
                stem = token.removesuffix(self._end_suffix)
                self._suffixes.add_word(
                    _word_to_symbols(token_bytes(stem), stem != token),
                    (token_id, len(stem)),
                )
        self._suffixes.make_automaton()
        self._compatible = BoundedCache(lambda pair: self._stay_apart(*pair))

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked before ``rank_limit`` crosses the boundary between two adjacent tokens.

        Walks back through the merges that formed the tokens, latest first. On equal rank, the leftmost applies first.
        """
        while self._rank_of_pair.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_tail), (right_rank, right_head, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False

    def encode(self, word: bytes) -> bytes:
        """Encode a word as packed token ids in linear time."""
        compatible = self._compatible
        last_tokens = []
        prefix_end = -1
        for end, match in self._suffixes.iter(
            _word_to_symbols(word, bool(self._end_suffix))
        ):
            if end > prefix_end and (
                match[1] > end or compatible[last_tokens[end - match[1]][0], match[0]]
            ):
                last_tokens.append(match)
                prefix_end = end
        ids = []
        while prefix_end >= 0:
            token_id, length = last_tokens[prefix_end]
            ids.append(token_id)
            prefix_end -= length
        return struct.pack(f"<{len(ids)}I", *ids[::-1])


def _word_to_symbols(word: bytes, ends_word: bool) -> str:
    return (
        word[:-1].decode("latin-1") + chr(word[-1] + WORD_END)
        if ends_word
        else word.decode("latin-1")
    )


class Codec:
    """Encodes and decodes full texts according to a tokenizer file."""

    def __init__(self, definition: bytes) -> None:
        config = json.loads(definition)
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
        if any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        ):
            raise ValueError(
                "Only added tokens that are matched literally are supported"
            )
        self._added = {
            content: struct.pack("<I", token_id)
            for content, token_id in added_tokens.items()
        }
        self._added_pattern = regex.compile(
            r"(\L<added>)" if added_tokens else "(?!)",
            added=added_tokens,
            ignore_unused=True,
        )
        self._normalizers = [
            _build_normalizer(step)
            for step in _get_pipeline_steps(config["normalizer"], "normalizers")
        ]
        self._word_pattern = _word_pattern(
            _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
        )
        self._splitter = Tokenizer.from_str(
            json.dumps({**config, "model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._encoder = PrefixEncoder(config["model"])
        self._ids_of_word = BoundedCache(
            lambda word: self._encoder.encode(word.encode())
        )

        if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"Unsupported decoder: {config['decoder']}")
        # Without a decoder, the tokenizers library joins the raw token strings with spaces.
        self._separator, to_bytes = (
            (b"", token_bytes) if config["decoder"] else (b" ", str.encode)
        )
        bytes_by_id = {
            token_id: to_bytes(token)
            for token, token_id in config["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token_id: content.encode() for content, token_id in added_tokens.items()
        }
        self._entries = pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 2)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        return pa.array(
            [self._encode_text(text) for text in texts.to_pylist()], pa.binary()
        )

    def _encode_text(self, text: str) -> bytes:
        parts = (
            self._added_pattern.split(text)
            if any(content in text for content in self._added)
            else [text]
        )
        return b"".join(
            self._added.get(part) or self._encode_ordinary(part) for part in parts
        )

    def _encode_ordinary(self, text: str) -> bytes:
        if is_unicode_stable(text):
            for normalize in self._normalizers:
                text = normalize(text)
            return b"".join(
                map(self._ids_of_word.__getitem__, self._word_pattern.findall(text))
            )
        # Fall back to the tokenizers library's slower pre-tokenizer when the result depends on the Unicode version.
        normalized = (
            self._splitter.normalizer.normalize_str(text) if self._normalizers else text
        )
        words = self._splitter.pre_tokenizer.pre_tokenize_str(normalized)
        return b"".join(
            self._ids_of_word[token_bytes(word).decode()] for word, _ in words
        )

    def decode(self, packed_ids: pa.Array) -> list[str]:
        """Decode each row of packed token ids to text."""
        rows = TextBytes.of(packed_ids)
        tokens = self._entries.take(
            np.minimum(rows.data.view("<u4"), len(self._entries) - 1)
        )
        unknown_id_rows = rows.text_at(4 * np.flatnonzero(tokens.is_null()))
        token_lists = list_array(
            tokens.drop_null(),
            rows.sizes // 4 - np.bincount(unknown_id_rows, minlength=len(packed_ids)),
        )
        joined = pc.binary_join(
            token_lists, pa.scalar(self._separator, pa.large_binary())
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]


@lru_cache(maxsize=1)
def _load_codec(definition: bytes) -> Codec:
    return Codec(definition)


def _get_pipeline_steps(section: dict | None, steps_key: str) -> list[dict]:
    return section.get(steps_key, [section]) if section else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC"}:
            return partial(unicodedata.normalize, "NFC")
        case {"type": "Lowercase"}:
            # The tokenizers library lowercases per character, so it never produces a final sigma.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            # Equivalent pattern that skips no-op replacements of single spaces.
            return partial(regex.compile(r"\s{2,}|[^\S ]").sub, " ")
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.compile(pattern).sub, content.replace("\\", r"\\"))
    raise ValueError(f"Unsupported normalizer: {step}")


def _word_pattern(steps: list[dict]) -> regex.Pattern:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return regex.compile(BYTE_LEVEL_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return regex.compile(pattern)
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")
