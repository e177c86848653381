"""Test the held-out accuracy and calibration of language identification."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from pulseframe.llm import queries
from pulseframe.llm.language import (
    LanguageModel,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from pulseframe.llm.model_files import load_model, save_model
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    make_long_text,
    make_prose,
    with_conflicting_columns,
)


def corpus(spark, num_docs, num_words, seed):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [3, 20, 1], k=num_docs)
    return make_documents(
        spark, [make_prose(rng, num_words, lang) for lang in languages], lang=languages
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_docs = make_documents(
        spark, [None, "", "Thing"], [None, None, 1], lang=["xx", "yy", None]
    )
    return fit_language_model(
        with_conflicting_columns(corpus(spark, 400, 80, seed=0).union(invalid_docs))
    )


def test_identifies_short_held_out_texts(spark, model):
    rows = identify_languages(corpus(spark, 500, 5, seed=1), model).toPandas()
    assert model.languages.tolist() == ["de", "en", "ru"]
    assert (rows.lang_pred == rows.lang).mean() > 0.99 and rows.rejected.mean() < 0.01


def test_reloaded_model_gives_same_predictions(spark, model, tmp_path):
    save_model(spark, model, f"{tmp_path}/language.npz")
    reloaded = load_model(spark, LanguageModel, f"{tmp_path}/language.npz")
    docs = corpus(spark, 20, 2, seed=2)
    assert (
        identify_languages(docs, reloaded).collect()
        == identify_languages(docs, model).collect()
    )


def test_scores_are_calibrated_for_overlapping_languages(spark):
    rng = random.Random(0)

    def make_overlapping_corpus(num_docs):
        """Build a corpus in which about half of each label's texts are in a shared third language."""
        languages = rng.choices(["de", "en"], k=num_docs)
        return make_documents(
            spark,
            [make_prose(rng, 8, rng.choice([lang, "ru"])) for lang in languages],
            lang=languages,
        )

    rows = identify_languages(
        make_overlapping_corpus(1000),
        fit_language_model(make_overlapping_corpus(3000)),
        min_score=0.75,
    ).toPandas()
    is_correct = rows.lang_pred == rows.lang
    is_shared = rows.text.str.contains("[а-я]")
    assert rows.score[is_shared].mean() == pytest.approx(
        is_correct[is_shared].mean(), abs=0.1
    )
    assert (
        rows.rejected[is_shared].mean() > 0.9
        and rows.rejected[~is_shared].mean() < 0.01
    )
    assert is_correct[~rows.rejected].mean() > 0.97


def test_scores_full_text_and_rejects_unknown_script(spark, model):
    texts = [
        make_prose(random.Random(0), 9000, "de") + make_long_text(),
        "Αυτό είναι ένα κείμενο σε άλλη γλώσσα. " * 9,
    ]
    mostly_english, greek = (
        identify_languages(make_documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (mostly_english.lang_pred, mostly_english.rejected, greek.rejected) == (
        "en",
        False,
        True,
    )


def test_keeps_mixed_known_languages_and_rejects_mostly_unknown_text(spark, model):
    rng = random.Random(0)
    greek = "Αυτό είναι ένα κείμενο σε άλλη γλώσσα. " * 90
    mixed_text = " ".join(
        make_prose(rng, 200, lang).encode()[:600].decode(errors="ignore")
        for lang in SYLLABLES
    )
    docs = make_documents(spark, [mixed_text, None, mixed_text + greek, mixed_text])
    rows = identify_languages(docs, model, min_score=0.9).orderBy("doc_id").toPandas()
    assert (rows.score < 0.9).all() and rows.rejected.tolist() == [
        False,
        True,
        True,
        False,
    ]
    assert sorted(
        row.doc_id for row in drop_unidentified(docs, model, 0.9).collect()
    ) == [0, 3]
    assert drop_unidentified(docs, model, 0.9, keep_mixed=False).isEmpty()


def test_handles_edge_case_texts_and_duplicate_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 … ½ 🙂", "The thing.", "The thing."]
    docs = with_conflicting_columns(make_documents(spark, texts, [None] * len(texts)))
    rows = identify_languages(docs, model).collect()
    assert len(rows) == len(texts) and all(0 <= row.score <= 1 for row in rows)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in SYLLABLES if has_letter else row[-3:] == ("und", 0, True)
        )
    accepted_rows = drop_unidentified(docs, model).collect()
    assert sorted(row.text for row in accepted_rows) == sorted(
        row.text for row in rows if not row.rejected
    )
    assert accepted_rows[0][2:] == ("extra",) * len(CONFLICTING_COLUMNS)


@pytest.mark.parametrize(
    ("lang", "result"), [(None, ("und", 0, False)), ("en", ("en", 1, False))]
)
def test_handles_fewer_than_two_known_languages(spark, lang, result):
    docs = make_documents(spark, ["Some text."], lang=[lang])
    assert identify_languages(docs, fit_language_model(docs)).first()[-3:] == result


def test_handles_one_short_text_per_language_and_empty_table(spark):
    docs = make_documents(spark, ["the thing", "жеть"], lang=["en", "ru"])
    assert (
        identify_languages(docs, fit_language_model(docs))
        .where("lang = lang_pred")
        .count()
        == 2
    )
    assert (
        identify_languages(docs.limit(0), fit_language_model(docs.limit(0))).collect()
        == []
    )


def test_query_is_accurate_without_leaking_held_out_labels(spark, small_dir, tmp_path):
    docs = (
        pq.read_table(f"{small_dir}/documents.parquet")
        .to_pandas()
        .sort_values("doc_id", ignore_index=True)
    )
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs.doc_id]
    )
    docs.assign(lang=np.where(held_out, "leak", docs.lang)).to_parquet(
        tmp_path / "documents.parquet"
    )
    rows = queries.document_languages(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    assert rows.held_out.tolist() == held_out.tolist() and "leak" not in set(
        rows.lang_pred
    )
    assert (rows.lang_pred == docs.lang)[held_out].mean() >= 0.97
