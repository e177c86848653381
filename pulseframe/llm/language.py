"""Language identification using averaged embeddings of hashed subwords and a linear softmax (Joulin et al., 2017).

The model is trained with stochastic gradient descent on passages of varying length, then calibrated on a holdout set:
logits are scaled according to the subword count, so that a score is the probability that the prediction is correct.
Low-confidence predictions are rejected (Chow, 1970). Text that mixes known languages also scores low, so per-passage
scores are used to distinguish it from unidentifiable text.
"""

from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.arrays import TextBytes, sliding_byte_windows, concat_ranges
from pulseframe.llm.batches import Columns, filter_by_text, with_derived_columns
from pulseframe.llm.documents import (
    document_key,
    sample_training_documents,
    sanitize_text,
)
from pulseframe.operators.reshape import ensure_min_partitions

UNDETERMINED = "und"

# Size limits for the training sample.
MAX_EXAMPLES = 20_000
MAX_EXAMPLE_BYTES = 4 << 20

HASH_BITS = 18
MAX_DIMENSION = 16
PASSAGE_BYTES = (12, 24, 48, 96, 192, 384)
BATCH_PASSAGES = 32
MIN_STEPS = 1500
LEARNING_RATE = 4.0
HOLDOUT_INTERVAL = 5

# By default, reject a prediction unless it is more likely to be right than wrong.
MIN_SCORE = 0.5
# A text is mixed-language if most of it falls in sentence-length passages that each score above this threshold.
MIN_PASSAGE_SCORE = 0.9
SENTENCE_BYTES = 96

_POSITIONS_PER_CHUNK = 1 << 15
_LETTER_OR_ZERO = np.array(
    [byte * (byte > 127 or chr(byte).isalpha()) for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageModel:
    """Embeddings per hash bucket, softmax ``weights`` for the sorted ``languages``, and calibration parameters.

    The logits of a text with ``n`` subwords are multiplied by ``sharpness * n / (n + half_evidence)``.
    """

    languages: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 1.0

    def probabilities(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return per-language probabilities from each text's embedding sum and subword count."""
        return _softmax(
            sums
            @ self.weights
            * (self.sharpness / (counts + self.half_evidence))[:, None]
        )


class _Passages(NamedTuple):
    """Normalized text (``letters``) split into passages, with the language index of each passage."""

    letters: TextBytes
    language: np.ndarray

    @classmethod
    def cut(
        cls, texts: pa.Array, language_ids: np.ndarray, rng: np.random.Generator
    ) -> "_Passages":
        normalized = _normalize_letters(texts)
        split_points = np.cumsum(
            rng.choice(PASSAGE_BYTES, len(normalized.data) // min(PASSAGE_BYTES))
        )
        offsets = np.union1d(
            normalized.offsets, split_points[split_points < len(normalized.data)]
        )
        return cls(
            TextBytes(normalized.data, offsets),
            language_ids[normalized.text_at(offsets[:-1])],
        )


def fit_language_model(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of a sample balanced across languages.

    The sample is limited to ``max_examples`` untruncated texts and ``max_bytes`` in total. Rows with a null language or
    empty text are ignored, and duplicate documents count once.
    """
    labelled = docs.select(
        document_key().alias("key"),
        F.octet_length("text").alias("size"),
        F.col("lang").cast("string").alias("label"),
    )
    sample = sample_training_documents(
        docs, labelled, max_examples, max_bytes, balanced=True
    ).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("key", "ascending")])
    return train(sample["text"].combine_chunks(), sample["label"].to_pylist(), seed)


def train(texts: pa.Array, labels: list[str], seed: int = 0) -> LanguageModel:
    """Fit and calibrate a model in memory. ``texts`` must be sorted by label."""
    languages, first_indices, language_ids, _ = np.unique_all(np.array(labels, str))
    if len(languages) < 2:
        return LanguageModel(
            languages,
            np.zeros((2**HASH_BITS + 1, 1), np.float32),
            np.zeros((1, 1), np.float32),
        )
    rng = np.random.default_rng(seed)
    is_holdout = (
        np.arange(len(texts)) - first_indices[language_ids]
    ) % HOLDOUT_INTERVAL == HOLDOUT_INTERVAL - 1
    training, holdout = (
        _Passages.cut(texts.filter(mask), language_ids[mask], rng)
        for mask in (~is_holdout, is_holdout)
    )
    model = LanguageModel(languages, *_train_sgd(training, len(languages), rng))
    return _calibrate(model, holdout) if is_holdout.any() else model


def _train_sgd(
    passages: _Passages, num_classes: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with SGD, decaying the learning rate linearly to 0.

    Embeddings are initialized to 0, so subwords unseen in training contribute nothing to the logits. The embedding
    dimension never needs to exceed the number of classes.
    """
    dimension = min(num_classes, MAX_DIMENSION)
    embeddings = np.zeros((2**HASH_BITS + 1, dimension), np.float32)
    weights = np.linalg.qr(rng.standard_normal((num_classes, dimension)))[0].T.astype(
        np.float32
    )
    windows = sliding_byte_windows(passages.letters.data, "<u4")
    starts = passages.letters.offsets
    sizes = passages.letters.sizes

    num_steps = max(-(-len(sizes) // BATCH_PASSAGES), MIN_STEPS)
    for step, batch in enumerate(
        np.resize(rng.permutation(len(sizes)), (num_steps, BATCH_PASSAGES))
    ):
        buckets = _hash_subwords(windows[concat_ranges(starts[batch], sizes[batch])])
        sums, counts = _sum_embeddings(
            embeddings, buckets, np.cumsum(sizes[batch]) - sizes[batch]
        )
        inverse_counts = 1 / np.maximum(counts, 1, dtype=np.float32)[:, None]
        error = _softmax(sums * inverse_counts @ weights)
        error[np.arange(len(batch)), passages.language[batch]] -= 1
        error *= LEARNING_RATE * (1 - step / num_steps)

        for column, update in zip(embeddings.T, (error @ weights.T * inverse_counts).T):
            np.subtract.at(
                column,
                buckets.ravel(),
                np.tile(np.repeat(update, sizes[batch]), len(buckets)),
            )
        embeddings[0] = 0
        weights -= (sums * inverse_counts).T @ error / len(batch)
    return embeddings, weights


def _calibrate(model: LanguageModel, passages: _Passages) -> LanguageModel:
    """Grid-search the logit scaling that maximizes the likelihood of the holdout passages."""
    sums, counts = _embed(model.embeddings, passages.letters)
    # Smooth the targets as in Platt scaling, so that a holdout set with no errors still gives a finite scale.
    targets = (np.eye(len(model.languages))[passages.language] * len(counts) + 1) / (
        len(counts) + len(model.languages)
    )

    def log_likelihood(candidate: LanguageModel) -> float:
        return (targets * np.log(candidate.probabilities(sums, counts) + 1e-300)).sum()

    grid = product(2.0 ** np.arange(-2, 4.5, 0.5), 4.0 ** np.arange(5))
    return max(
        (
            replace(model, sharpness=sharpness, half_evidence=half_evidence)
            for sharpness, half_evidence in grid
        ),
        key=log_likelihood,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    keep_mixed: bool = True,
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag for ``score <= min_score``.

    With ``keep_mixed``, a text that scores low only because it mixes known languages is not rejected.

    Predictions use the full ``text`` and no other column. Text that is null or has no letters is labelled ``und`` with
    score 0 and rejected. Ties between languages are broken alphabetically. A model with no languages labels every text
    ``und`` and rejects only those without letters. Rows are scored independently, without a shuffle, so duplicates are
    preserved. Other columns pass through, unless they share a name with one of the three output columns.
    """
    identify = partial(
        _identify_batch,
        docs.sparkSession.sparkContext.broadcast(model),
        min_score,
        keep_mixed,
    )
    return with_derived_columns(
        ensure_min_partitions(docs),
        sanitize_text(),
        identify,
        "lang_pred string, score double, rejected boolean",
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    keep_mixed: bool = True,
) -> DataFrame:
    """Drop the rows that :func:`identify_languages` rejects, leaving the columns unchanged."""
    identify = partial(
        _identify_batch,
        docs.sparkSession.sparkContext.broadcast(model),
        min_score,
        keep_mixed,
    )
    return filter_by_text(
        ensure_min_partitions(docs), sanitize_text(), lambda texts: ~identify(texts)[-1]
    )


def _identify_batch(
    shared: Broadcast, min_score: float, keep_mixed: bool, texts: pa.Array
) -> Columns:
    model = shared.value
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if not len(model.languages):
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), ~has_letter
    probabilities = model.probabilities(
        *_embed(model.embeddings, _normalize_letters(texts))
    )
    scores = probabilities.max(axis=1) * has_letter
    languages = np.where(
        has_letter, model.languages[probabilities.argmax(axis=1)], UNDETERMINED
    )
    rejected = scores <= min_score
    if keep_mixed and (low_confidence := rejected & has_letter).any():
        rejected[low_confidence] = ~_is_mixed_language(
            model, max(min_score, MIN_PASSAGE_SCORE), texts.filter(low_confidence)
        )
    return languages, scores, rejected


def _is_mixed_language(
    model: LanguageModel, min_score: float, texts: pa.Array
) -> np.ndarray:
    """Return whether more than half of each text's subwords are in passages that score above ``min_score``."""
    normalized = _normalize_letters(texts)
    passage_counts = np.maximum(normalized.sizes // SENTENCE_BYTES, 1)
    text_indices = np.repeat(np.arange(len(texts)), passage_counts)
    starts = normalized.offsets[text_indices] + SENTENCE_BYTES * concat_ranges(
        np.zeros_like(passage_counts), passage_counts
    )
    sums, counts = _embed(
        model.embeddings,
        TextBytes(normalized.data, np.append(starts, len(normalized.data))),
    )
    is_confident = model.probabilities(sums, counts).max(axis=1) > min_score
    return np.bincount(text_indices, np.where(is_confident, counts, -counts)) > 0


def _normalize_letters(texts: pa.Array) -> TextBytes:
    """Lowercase each text, pad both ends with a zero byte, and replace non-letter ASCII bytes with zero."""
    padded = TextBytes.of(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    return TextBytes(_LETTER_OR_ZERO[padded.data], padded.offsets)


def _hash_subwords(windows: np.ndarray) -> np.ndarray:
    """Hash the byte 2-, 3- and 4-grams at each position into buckets. N-grams that span words map to bucket 0."""
    first, second, third = (
        windows & np.uint32(0xFF << shift) > 0 for shift in (0, 8, 16)
    )
    ngrams = np.stack(
        [
            windows & np.uint32(0xFFFF) | np.uint32(0xFFFF0000),
            windows | np.uint32(0xFF000000),
            windows,
        ]
    )
    buckets = (ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - HASH_BITS)) + np.uint32(
        1
    )
    return (buckets * np.stack([first | second, second, second & third])).astype(
        np.intp
    )


def _sum_embeddings(
    embeddings: np.ndarray, buckets: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sums = np.add.reduceat(embeddings.take(buckets, axis=0).sum(axis=0), starts)
    return sums, np.add.reduceat((buckets > 0).sum(axis=0, dtype=np.int32), starts)


def _embed(embeddings: np.ndarray, letters: TextBytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of subword embeddings and the subword count for each text."""
    windows = sliding_byte_windows(letters.data, "<u4")
    starts = letters.offsets[:-1]
    sums = np.zeros((len(starts), embeddings.shape[1]))
    counts = np.zeros(len(starts))
    for chunk_start in range(0, len(windows), _POSITIONS_PER_CHUNK):
        buckets = _hash_subwords(
            windows[chunk_start : chunk_start + _POSITIONS_PER_CHUNK].copy()
        )
        text_slice = slice(
            letters.text_at(chunk_start),
            np.searchsorted(starts, chunk_start + _POSITIONS_PER_CHUNK),
        )
        chunk_sums, chunk_counts = _sum_embeddings(
            embeddings, buckets, np.maximum(starts[text_slice] - chunk_start, 0)
        )
        sums[text_slice] += chunk_sums
        counts[text_slice] += chunk_counts
    return sums, counts


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
