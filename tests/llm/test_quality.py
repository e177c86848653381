"""Test the ordinal classifier's parameter recovery and held-out accuracy. Low-quality and toxic text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pulseframe.llm.model_files import load_model, save_model
from pulseframe.llm.quality import (
    SparseFeatures,
    QualityModel,
    drop_low_quality,
    fit_cumulative_logit,
    fit_quality_model,
    grade_documents,
    extract_hashed_features,
)
from pulseframe.llm.tables import CLEAN_GRADE, read_corpus_table, read_ratings
from pulseframe.operators.reshape import create_small_table
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    make_long_text,
    make_prose,
    with_conflicting_columns,
)

GRADES = (1, 3, 4)


def make_graded_text(rng, grade):
    words = make_prose(rng, rng.randint(10, 200), rng.choice(["de", "en"])).split()
    if grade == 3:
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["numbskull", "dunderheads", "dunderheaded"]),
        )
    return "!! ".join(words).upper() if grade == 1 else " ".join(words)


def make_ratings(spark, rows):
    return create_small_table(spark, rows, "doc_id bigint, grade int")


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    return make_documents(
        spark, [make_graded_text(rng, GRADES[i % 3]) for i in range(900)]
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    edge_case_ratings = [(None, 4), (700, None), (0, 4), (10**6, 1)]
    ratings = make_ratings(
        spark,
        [(doc_id, GRADES[doc_id % 3]) for doc_id in range(600)] + edge_case_ratings,
    )
    return fit_quality_model(with_conflicting_columns(corpus.union(corpus)), ratings)


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    has_feature = rng.random((20_000, 4)) < 0.4
    weights = [1.5, -2, 0, 0.7]
    thresholds = [-1, 0.5, 2]
    levels = np.digitize(has_feature @ weights + rng.logistic(size=20_000), thresholds)
    fitted = fit_cumulative_logit(SparseFeatures(*np.nonzero(has_feature)), levels, 4)
    assert np.concatenate(fitted) == pytest.approx([*thresholds, *weights], abs=0.08)


def test_features_are_batch_independent_and_cover_full_text():
    texts = [*EDGE_CASE_TEXTS[1:], make_long_text(), make_long_text() + " numbskull"]
    batched = extract_hashed_features(pa.array(texts))
    per_text = [
        extract_hashed_features(pa.array([text])).column.tolist() for text in texts
    ]
    assert [
        batched.column[batched.text == i].tolist() for i in range(len(texts))
    ] == per_text
    assert set(per_text[-2]) < set(per_text[-1])


def test_predicts_grades_of_held_out_documents(corpus, model):
    rows = grade_documents(corpus.where("doc_id >= 600"), model, min_grade=4).toPandas()
    true_grades = np.array(GRADES)[rows.doc_id % 3]
    assert (
        model.grades.tolist() == list(GRADES)
        and model.thresholds[0] < model.thresholds[1]
    )
    assert np.abs(rows.expected_grade - true_grades).mean() < 0.1
    assert (rows.selected == (true_grades == 4)).mean() > 0.99 and rows.selected.equals(
        rows.tail_probability >= 0.5
    )
    assert grade_documents(corpus, model, min_grade=3).where("selected").count() == 600


def test_model_uses_term_frequency_of_word_present_in_all_texts(spark):
    rng = random.Random(1)
    texts = [
        make_prose(rng, 600) + " numbskull" * (1 if i % 2 else 12) for i in range(200)
    ]
    docs = make_documents(spark, texts)
    ratings = make_ratings(spark, [(doc_id, doc_id % 2) for doc_id in range(120)])
    filtered_df = drop_low_quality(
        docs.where("doc_id >= 120"), fit_quality_model(docs, ratings), min_grade=1
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(121, 200, 2)
    )


def test_uninformative_features_yield_class_priors(spark):
    docs = make_documents(spark, ["The same text."] * 4)
    ratings = make_ratings(spark, enumerate([0, 1, 1, 1]))
    assert grade_documents(docs, fit_quality_model(docs, ratings), 1).first()[
        -2
    ] == pytest.approx(0.75, abs=0.01)


def test_save_and_load_preserves_probabilities(spark, model, tmp_path):
    save_model(spark, model, f"{tmp_path}/quality.npz")
    reloaded = load_model(spark, QualityModel, f"{tmp_path}/quality.npz")
    texts = pa.array(EDGE_CASE_TEXTS[1:])
    assert np.array_equal(reloaded.reaching(texts), model.reaching(texts))


def test_edge_case_and_duplicate_rows(spark, model):
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [*EDGE_CASE_TEXTS, *[make_long_text()] * 2],
            [None] * (len(EDGE_CASE_TEXTS) + 2),
        )
    )
    rows = grade_documents(docs, model, 4).collect()
    assert len(rows) == docs.count() and all(
        1 <= row.expected_grade <= 4 for row in rows
    )
    assert [row[-3:] for row in rows if not row.text] == [(1, 0, False)] * 2
    filtered_rows = drop_low_quality(docs, model, 4).collect()
    assert sorted(row.text for row in filtered_rows) == sorted(
        row.text for row in rows if row.selected
    )
    assert filtered_rows[0][2:] == ("extra",) * len(CONFLICTING_COLUMNS)


@pytest.mark.parametrize(
    ("rated", "result"),
    [([], (None, 1, True)), ([(0, 2)], (2, 1, True)), ([(0, 1)], (1, 0, False))],
)
def test_fit_with_fewer_than_two_distinct_grades(spark, rated, result):
    docs = make_documents(spark, ["Some text."])
    assert (
        grade_documents(
            docs, fit_quality_model(docs, make_ratings(spark, rated)), 2
        ).first()[-3:]
        == result
    )


def test_empty_input(spark, model):
    assert grade_documents(make_documents(spark, []), model, 4).collect() == []


def test_held_out_accuracy_on_sample_tables(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    ratings = read_ratings(spark, sample_dir)
    graded_df = grade_documents(
        docs, fit_quality_model(docs, ratings.where("doc_id % 4 != 0")), CLEAN_GRADE
    )
    rows = (
        graded_df.join(read_corpus_table(spark, sample_dir, "labels"), "doc_id")
        .where("doc_id % 4 = 0")
        .toPandas()
    )
    assert rows.selected[(rows.quality == 1) & (rows.toxic == 0)].mean() >= 0.98
    assert rows.selected[rows.quality == 0].mean() <= 0.1
