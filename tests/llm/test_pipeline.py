"""Test the five-stage pipeline end to end on synthetic clean, low-quality, toxic and duplicate documents."""

import random
from pathlib import Path

import pandas as pd
import pytest

import corpus_pipeline
from pulseframe.llm.tables import read_corpus_table
from pulseframe.operators.reshape import create_small_table
from pulseframe.session import write_scratch_table, get_shared_folder
from tests.llm.made_up import CONFLICTING_COLUMNS, make_prose, with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_documents(spark, folder, docs, labels):
    rows = [(doc_id, text, lang, None, len(text or "")) for doc_id, text, lang in docs]
    create_small_table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_small_table(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng = random.Random(0)
    clean = [
        (i, make_prose(rng, 120, lang), lang)
        for i, lang in enumerate(["en", "de"] * 40)
    ]
    spam = [
        (100 + i, "$$$ ".join(make_prose(rng, 60).split()), "en") for i in range(30)
    ]
    toxic = [
        (200 + i, make_prose(rng, 120) + " You numbskull.", "en") for i in range(30)
    ]
    edge_cases = [
        (300, clean[0][1], "en"),
        (301, clean[2][1].replace(" ", "\n", 3), None),
        (302, f"{make_prose(rng, 150)}#{clean[4][1][:400]}#", "en"),
        (303, "Αυτό είναι ένα κείμενο σε άλλη γλώσσα.", None),
        (304, None, "en"),
        (None, make_prose(rng, 120), None),
        clean[6],
    ]
    labels = [
        (doc_id, int(doc_id // 100 != 1), int(doc_id >= 200))
        for doc_id, *_ in clean[8:] + spam[5:] + toxic[5:]
    ]
    return write_documents(
        spark,
        tmp_path_factory.mktemp("corpus"),
        clean + spam + toxic + edge_cases,
        [*labels, (0, None, 1)],
    )


def test_each_stage_affects_only_its_target_documents(spark, planted):
    tables = [with_conflicting_columns(read_corpus_table(spark, planted, "documents"))]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(write_scratch_table(stage(spark, tables[-1], planted)))
    assert all(df.dtypes == tables[0].dtypes for df in tables[:-1])
    raw, clean, identified, deduped, trimmed, pieces = (
        df.fillna(-1, "doc_id").toPandas() for df in tables
    )

    assert sorted(clean.doc_id[clean.doc_id != 303]) == sorted(
        [-1, *range(80), 6, 300, 301, 302]
    )
    assert sorted(identified.doc_id) == sorted([-1, *range(80), 6, 300, 301, 302])
    assert (
        sorted(deduped.doc_id)
        == sorted(trimmed.doc_id)
        == sorted(set(pieces.doc_id))
        == [-1, *range(80), 302]
    )
    (changed,) = pd.concat([trimmed, raw, raw]).drop_duplicates(keep=False).itertuples()
    assert (changed.doc_id, changed.text[-3:], changed.n_chars) == (
        302,
        ".##",
        len(changed.text),
    )
    assert (trimmed[list(CONFLICTING_COLUMNS)] == "extra").all(axis=None)


def test_full_run_packs_remaining_documents_and_deletes_intermediate_tables(
    spark, planted
):
    def list_scratch_tables():
        return {
            path.parent.name
            for path in Path(get_shared_folder(spark).removeprefix("file:")).glob(
                "*/*.parquet"
            )
        }

    existing_tables = list_scratch_tables()
    pieces = corpus_pipeline.run(spark, planted)
    assert {row.doc_id for row in pieces.select("doc_id").collect()} == {
        None,
        *range(80),
        302,
    }
    assert [name.split("-")[0] for name in list_scratch_tables() - existing_tables] == [
        "packing"
    ]


def test_workspace_run_resumes_from_failed_stage(spark, planted, tmp_path, monkeypatch):
    def failing_stage(spark, docs, sf_dir):
        raise OSError("made-up outage")

    stages = corpus_pipeline.STAGES
    workspace = f"{tmp_path}/work"
    failing_stages = [(name, failing_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(OSError, match="made-up outage"):
        corpus_pipeline.run_in_workspace(spark, planted, workspace)

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    report = corpus_pipeline.run_in_workspace(
        spark, f"{planted}/", workspace
    ).toPandas()
    pieces = pd.read_parquet(f"{workspace}/packing/table")
    assert set(pieces.doc_id.fillna(-1)) == {-1, *range(80), 302}
    assert report.stage.tolist() == [name for name, _ in stages]
    assert report.rows_out.tolist()[1:] == [85, 82, 82, len(pieces)]
    assert report.rows_in.tolist() == [147, *report.rows_out[:-1]]

    with pytest.raises(ValueError, match="another corpus"):
        corpus_pipeline.run_in_workspace(
            spark, write_documents(spark, tmp_path, [], []), workspace
        )


def test_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_documents(spark, tmp_path, [], [])).collect()
        == []
    )
