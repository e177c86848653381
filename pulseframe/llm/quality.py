"""Document quality grading using ordinal regression with a cumulative logit link (McCullagh, 1980).

A document's score is the sum of the weights of its hashed text features. All grades share this score: the probability
of at least a given grade is the sigmoid of the score minus that grade's threshold. Thresholds increase with the grade.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.arrays import (
    HASH_MULTIPLIER,
    TextBytes,
    change_mask,
    list_array,
    sliding_byte_windows,
    concat_ranges,
    find_true_runs,
)
from pulseframe.llm.batches import (
    Columns,
    map_batches,
    filter_by_text,
    with_derived_columns,
)
from pulseframe.llm.documents import (
    document_key,
    sample_training_documents,
    sanitize_text,
)
from pulseframe.operators.reshape import ensure_min_partitions
from pulseframe.session import materialize

# Size limits for the training sample.
MAX_EXAMPLES = 12_000
MAX_EXAMPLE_BYTES = 48 << 20

HASH_BITS = 22
PREFIX_BYTES = (4, 5, 6, 7, 8)
# A ratio, such as the fraction of uppercase letters in a text, produces one binary feature per threshold it meets.
SHARE_LEVELS = np.array(
    [0.005, 0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
)
# A hash bucket produces one binary feature per density threshold (hits per word) it meets. This distinguishes a text
# full of insults from a long text in which one word happens to share a prefix with an insult.
DENSITY_LEVELS = np.array([0, 0.001, 0.003, 0.01])

# Minimum G-test statistic against the grades to select a feature; the false positive rate is about 1 in 5,000.
MIN_ASSOCIATION_SCORE = 17.0
L2_PENALTY = 0.3
STEPS = 300
LEARNING_RATE = 0.1

_NUM_DENSITY_LEVELS = len(DENSITY_LEVELS)
_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
# Uppercase letters, digits and other letters each form one byte class. Every other byte is its own class.
_ASCII_CLASSES = [
    ord("A" if c.isupper() else "0" if c.isdigit() else "a" if c.isalpha() else c)
    for c in map(chr, range(128))
]
_BYTE_TO_CLASS = np.array(_ASCII_CLASSES + [ord("a")] * 128, np.uint8)
_PREFIX_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class SparseFeatures(NamedTuple):
    """A sparse binary matrix in COO format: ``text[i]`` has feature ``column[i]``. Entries are unique and sorted."""

    text: np.ndarray
    column: np.ndarray


def extract_hashed_features(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> SparseFeatures:
    """Extract hashed features for each text's words, word prefixes, byte class ratios and repeated-word ratio.

    If given, ``bucket_mask`` selects the hash buckets to keep. Each bucket maps to consecutive columns, one for each
    of the ``DENSITY_LEVELS``.
    """
    return _with_lower_densities(*_extract_max_density_features(texts, bucket_mask))


def _with_lower_densities(
    text_idx: np.ndarray, max_density_columns: np.ndarray
) -> SparseFeatures:
    level = max_density_columns % _NUM_DENSITY_LEVELS
    return SparseFeatures(
        np.repeat(text_idx, level + 1),
        concat_ranges(max_density_columns - level, level + 1),
    )


def _extract_max_density_features(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> SparseFeatures:
    """Like :func:`extract_hashed_features`, but keep only each bucket's highest density, which implies the rest."""
    lowercased = TextBytes.of(
        pc.binary_join_element_wise(pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    starts, ends = find_true_runs(_IS_LETTER[lowercased.data])
    word_counts = np.diff(np.searchsorted(starts, lowercased.offsets))
    lengths = ends - starts
    word_to_text = np.repeat(np.arange(len(texts)), word_counts)
    windows = sliding_byte_windows(lowercased.data, "<u8")
    prefixes = windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
    word_hashes = (prefixes + lengths.view(np.uint64)) * HASH_MULTIPLIER ^ np.where(
        lengths > 8, windows[np.maximum(ends - 8, 0)], 0
    )
    feature_groups = [
        (word_to_text, word_hashes),
        *(
            (word_to_text[lengths >= n], prefixes[lengths >= n] & _PREFIX_MASKS[n])
            for n in PREFIX_BYTES
        ),
    ]

    raw = TextBytes.of(texts)
    class_bins = (
        np.repeat(128 * np.arange(len(texts)), raw.sizes) + _BYTE_TO_CLASS[raw.data]
    )
    class_ratios = (
        np.bincount(class_bins, minlength=128 * len(texts)).reshape(-1, 128)
        / np.maximum(raw.sizes, 1)[:, None]
    )
    repeat_ratios = np.bincount(
        word_to_text[~change_mask(word_to_text, word_hashes)], minlength=len(texts)
    ) / np.maximum(word_counts, 1)
    text_idx, ratio_idx, level = np.nonzero(
        np.column_stack([class_ratios, repeat_ratios])[..., None] >= SHARE_LEVELS
    )
    feature_groups.append(
        (text_idx, (ratio_idx * len(SHARE_LEVELS) + level).astype(np.uint64))
    )

    entries = []
    for text_idx, values in feature_groups:
        mixed = values * HASH_MULTIPLIER
        bucket = (
            (mixed ^ mixed >> np.uint64(32)) * HASH_MULTIPLIER
            >> np.uint64(64 - HASH_BITS)
        ).view(np.int64)
        entries.append(
            (text_idx << HASH_BITS | bucket)[
                ... if bucket_mask is None else bucket_mask[bucket]
            ]
        )
    entries = np.sort(np.concatenate(entries))
    run_starts = np.flatnonzero(change_mask(entries))
    text_idx, bucket = np.divmod(entries[run_starts], 2**HASH_BITS)
    density = (
        np.diff(run_starts, append=len(entries)) / np.maximum(word_counts, 1)[text_idx]
    )
    return SparseFeatures(
        text_idx,
        bucket * _NUM_DENSITY_LEVELS
        + np.searchsorted(DENSITY_LEVELS, density, "right")
        - 1,
    )


def _project_features(features: SparseFeatures, columns: np.ndarray) -> SparseFeatures:
    """Keep only the entries in ``columns``, which must be sorted, and reindex those columns from 0."""
    is_selected = np.isin(features.column, columns, kind="table")
    return SparseFeatures(
        features.text[is_selected],
        np.searchsorted(columns, features.column[is_selected]),
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: sorted ``grades``, the ``thresholds`` between them, and ``weights`` for sorted ``columns``."""

    grades: np.ndarray
    thresholds: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    @cached_property
    def _is_weighted(self) -> np.ndarray:
        return (
            np.bincount(self.columns // _NUM_DENSITY_LEVELS, minlength=2**HASH_BITS) > 0
        )

    def reaching(self, texts: pa.Array) -> np.ndarray:
        """Return, for each text and grade, the probability of that grade or higher."""
        text_idx, column_idx = _project_features(
            extract_hashed_features(texts, self._is_weighted), self.columns
        )
        scores = np.bincount(text_idx, self.weights[column_idx], len(texts))
        return _sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> QualityModel:
    """Fit a model on a sample of the documents that have a ``grade`` in ``ratings``, joined on ``doc_id``.

    The sample is limited to ``max_examples`` untruncated texts and ``max_bytes`` in total. Null ids, null grades and
    empty texts are ignored. Duplicate documents count once, and a document with several grades gets the lowest.
    """
    labels = ratings.groupBy("doc_id").agg(F.min("grade").cast("int").alias("label"))
    doc_sizes = docs.select(
        "doc_id", document_key().alias("key"), F.octet_length("text").alias("size")
    )
    sample = sample_training_documents(
        docs, doc_sizes.join(labels, "doc_id"), max_examples, max_bytes
    )

    def extract_feature_lists(texts: pa.Array) -> Columns:
        text_idx, column_idx = _extract_max_density_features(texts)
        return [
            list_array(
                column_idx.astype(np.int32), np.bincount(text_idx, minlength=len(texts))
            )
        ]

    examples = materialize(
        with_derived_columns(
            sample, F.col("text"), extract_feature_lists, "peaks array<int>"
        ).drop("text")
    )
    grade_counts = dict(sorted(examples.groupBy("label").count().collect()))
    grades = np.array(list(grade_counts))
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), np.empty(0, np.int64), np.empty(0))
    columns = _select_informative_features(examples, grade_counts)
    # Training also uses one max-density entry per text and bucket, representing all the selected columns it implies.
    max_density_columns = np.unique(
        concat_ranges(columns, _NUM_DENSITY_LEVELS - columns % _NUM_DENSITY_LEVELS)
    )
    weight_mapping = _project_features(
        _with_lower_densities(np.arange(len(max_density_columns)), max_density_columns),
        columns,
    )

    def reindex_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        column_to_index = np.full(_NUM_DENSITY_LEVELS << HASH_BITS, -1, np.int32)
        column_to_index[max_density_columns] = np.arange(len(max_density_columns))
        for batch in batches:
            reindexed = (
                column_to_index[feature_list.values] for feature_list in batch["peaks"]
            )
            yield batch["key"], batch["label"], [
                indices[indices >= 0] for indices in reindexed
            ]

    matrix = (
        map_batches(
            examples, reindex_features, "key bigint, label int, columns array<int>"
        )
        .toArrow()
        .sort_by("key")
    )
    row_idx = np.repeat(np.arange(len(matrix)), pc.list_value_length(matrix["columns"]))
    features = SparseFeatures(
        row_idx, pc.list_flatten(matrix["columns"]).to_numpy().astype(np.intp)
    )
    levels = np.searchsorted(grades, matrix["label"])
    thresholds, weights = fit_cumulative_logit(
        features, levels, len(columns), weight_mapping
    )
    return QualityModel(grades, thresholds, columns, weights)


def _select_informative_features(
    examples: DataFrame, grade_counts: dict[int, int]
) -> np.ndarray:
    """Select the columns associated with the grade by a G-test, so that long texts don't accumulate noise."""
    total = sum(grade_counts.values())

    def g_test_term(observed: str, expected: str) -> str:
        return f"zeroifnull(({observed}) * ln(try_divide({observed}, {expected})))"

    def g_statistic(level: int) -> Column:
        has_feature = f"peak % {_NUM_DENSITY_LEVELS} >= {level}"
        terms = []
        for grade, count in grade_counts.items():
            observed = f"count_if({has_feature} AND label = {grade})"
            expected = f"count_if({has_feature}) * {count} / {total}"
            terms += [
                g_test_term(observed, expected),
                g_test_term(f"{count} - {observed}", f"{count} - {expected}"),
            ]
        return 2 * F.expr(" + ".join(terms))

    features = examples.select("label", F.explode("peaks").alias("peak"))
    buckets = features.groupBy(
        F.expr(f"peak DIV {_NUM_DENSITY_LEVELS}").alias("bucket")
    )
    bucket_scores = buckets.agg(
        F.array(*map(g_statistic, range(_NUM_DENSITY_LEVELS))).alias("levels")
    )
    feature_scores = bucket_scores.select(
        "bucket", F.posexplode("levels").alias("level", "evidence")
    )
    selected = feature_scores.where(F.col("evidence") >= MIN_ASSOCIATION_SCORE).select(
        F.col("bucket") * _NUM_DENSITY_LEVELS + F.col("level")
    )
    return np.sort(selected.toArrow()[0])


def fit_cumulative_logit(
    features: SparseFeatures,
    levels: np.ndarray,
    num_weights: int,
    weight_mapping: SparseFeatures | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and ``num_weights`` weights with Adam, maximizing the L2-penalized likelihood of ``levels``.

    Every level from 0 to the maximum must occur. Gaps between thresholds are learned in log space to keep them ordered.
    ``weight_mapping`` maps each column of ``features`` to the weights it sums; the default is one weight per column.
    """
    text_idx, column_idx = features
    source, target = weight_mapping or (np.arange(num_weights),) * 2
    row_starts = np.flatnonzero(change_mask(text_idx))
    feature_counts = np.bincount(text_idx, minlength=len(levels))

    def sum_per_text(weights: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(
            np.bincount(source, weights[target]).take(column_idx), row_starts
        )
        return np.bincount(text_idx[row_starts], sums, len(levels))

    def sum_per_weight(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            target,
            np.bincount(column_idx, np.repeat(values, feature_counts), len(source))[
                source
            ],
            num_weights,
        )

    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    num_thresholds = len(cumulative_probs)
    # Mean-center the scores to decouple the weights from the thresholds.
    feature_means = sum_per_weight(np.ones(len(levels))) / len(levels)

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.cumsum(np.append(parameters[0], np.exp(parameters[1:num_thresholds]))),
            parameters[num_thresholds:],
        )

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        thresholds, weights = unpack(parameters)
        scores = sum_per_text(weights) - feature_means @ weights
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        prob_at_least = _sigmoid(scores - bounds[levels])
        prob_above = _sigmoid(scores - bounds[levels + 1])
        gap_term = 1 / np.expm1(np.diff(bounds))[levels]
        threshold_grad = (
            np.bincount(levels, 1 - prob_at_least + gap_term)[1:]
            - np.bincount(levels, prob_above + gap_term)[:-1]
        )
        score_grad = prob_at_least + prob_above - 1
        weight_grad = (
            sum_per_weight(score_grad)
            - feature_means * score_grad.sum()
            + L2_PENALTY * weights
        )
        return np.append(
            np.cumsum(threshold_grad[::-1])[::-1] * np.append(1, np.diff(thresholds)),
            weight_grad,
        )

    parameters = np.concatenate(
        [
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
            np.zeros(num_weights),
        ]
    )
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, STEPS + 1):
        grad = compute_gradient(parameters)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        parameters -= LEARNING_RATE * min(1, 2 - 2 * step / STEPS) * direction
    thresholds, weights = unpack(parameters)
    return thresholds + feature_means @ weights, weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (the probability of at least ``min_grade``) and ``selected``.

    A document is selected if that probability is at least ``min_probability``. Null or empty texts get the lowest
    grade and probability 0, and are never selected. A model fitted without ratings selects every other text, with a
    null grade and probability 1. Rows are graded independently, without a shuffle, so duplicates are preserved.
    Existing columns with these three names are replaced; all others pass through.
    """
    schema = "expected_grade double, tail_probability double, selected boolean"
    return with_derived_columns(
        ensure_min_partitions(docs),
        sanitize_text(),
        partial(_grade_batch, model, min_grade, min_probability),
        schema,
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`grade_documents` selects, with their columns unchanged."""
    return filter_by_text(
        ensure_min_partitions(docs),
        sanitize_text(),
        lambda texts: _grade_batch(model, min_grade, min_probability, texts)[-1],
    )


def _grade_batch(
    model: QualityModel, min_grade: int, min_probability: float, texts: pa.Array
) -> Columns:
    has_text = pc.binary_length(texts).to_numpy() > 0
    if not len(model.grades):
        return pa.nulls(len(texts)), has_text.astype(float), has_text
    tail_probs = (
        np.column_stack([model.reaching(texts), np.zeros(len(texts))])
        * has_text[:, None]
    )
    min_grade_prob = tail_probs[:, np.searchsorted(model.grades, min_grade)]
    return (
        model.grades[0] + tail_probs[:, 1:-1] @ np.diff(model.grades),
        min_grade_prob,
        has_text & (min_grade_prob >= min_probability),
    )
