"""Token counting for unigram tokenizers, without materializing the tokens.

An Aho-Corasick automaton finds the vocabulary pieces in a word. A Viterbi pass over the matches tracks only the best
score and its token count for each prefix, so no lattice or backtracking is needed.
"""

import math
import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from pulseframe.llm.batches import Columns, with_derived_columns
from pulseframe.llm.documents import sanitize_text
from pulseframe.llm.vocabularies import BoundedCache, broadcast_file
from pulseframe.operators.reshape import ensure_min_partitions

# Out-of-vocabulary characters score this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

# Normalized text encodes spaces as U+2581. Each word includes its leading spaces.
SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_tokens``: the number of pieces in the best-scoring segmentation of each full ``text``.

    ``model_file`` is a SentencePiece model that supplies the normalization, vocabulary and scores. It is treated as
    a unigram model regardless of how it was trained. Null or empty text has 0 tokens. Rows are counted independently,
    without a shuffle, so duplicates are preserved. An existing ``n_tokens`` is replaced; other columns pass through.
    """
    model = broadcast_file(docs.sparkSession, model_file)

    def count_batch(texts: pa.Array) -> Columns:
        processor, counter = _load_unigram_model(model.value)
        return [
            [counter.count(processor.normalize(text)) for text in texts.to_pylist()]
        ]

    return with_derived_columns(
        ensure_min_partitions(docs), sanitize_text(), count_batch, "n_tokens bigint"
    )


class UnigramCounter:
    """Token counter that follows unigram segmentation rules.

    Score ties are broken in favour of the longest final piece. With ``byte_fallback``, an unknown character counts as
    one token per UTF-8 byte; otherwise, consecutive unknown characters count as a single token.
    """

    def __init__(self, scores: dict[str, float], byte_fallback: bool) -> None:
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score, 1))
        self._pieces.make_automaton()
        self._spans_words = any(SPACE in piece.lstrip(SPACE) for piece in scores)
        self._count_of_word = BoundedCache(self._viterbi)

    def count(self, normalized_text: str) -> int:
        """Count the tokens in normalized text. Counts are cached per word unless a vocabulary piece spans words."""
        if self._spans_words:
            return self._viterbi(normalized_text)
        return sum(map(self._count_of_word.__getitem__, _WORD.findall(normalized_text)))

    def _viterbi(self, text: str) -> int:
        # Matches are ordered by end position, longest first. Index -1 represents the empty prefix.
        matches = self._pieces.iter(text)
        if not self._characters.issuperset(text):
            unknown_positions = (
                end
                for end, character in enumerate(text)
                if character not in self._characters
            )
            matches = sorted(
                [
                    *matches,
                    *((end, (1, self._unknown_score, 0)) for end in unknown_positions),
                ],
                key=lambda m: m[0],
            )
        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        last_unknown_end = None
        for end, (length, score, num_tokens) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                if not num_tokens:
                    num_tokens = (
                        len(text[end].encode())
                        if self._byte_fallback
                        else int(last_unknown_end != end - 1)
                    )
                    last_unknown_end = end
                best_scores[end] = score
                counts[end] = counts[end - length] + num_tokens
        return counts[len(text) - 1]


@lru_cache(maxsize=1)
def _load_unigram_model(model: bytes) -> tuple[SentencePieceProcessor, UnigramCounter]:
    processor = SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    reserved_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    scores = {
        processor.id_to_piece(i): processor.get_score(i)
        for i in ids
        if not any(check(i) for check in reserved_checks)
    }
    return processor, UnigramCounter(scores, any(map(processor.is_byte, ids)))
