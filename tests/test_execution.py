"""Test the physical plan properties and scratch storage behaviour that matter on a cluster."""

import re
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pulseframe.jobs import explore
from pulseframe.jobs.ingest import read_csv_records
from pulseframe.operators.joins import left_join_lookup
from pulseframe.operators.reshape import broadcast_if_small, ensure_min_partitions
from pulseframe.plans.catalog import QUERIES
from pulseframe.plans.inputs import read_clean_patients
from pulseframe.screening.features import Encoding
from pulseframe.screening.models import load_model
from pulseframe.screening.records import clean_records
from pulseframe.screening.scoring import build_responses, score
from pulseframe.screening.submissions import check_forms_for_scoring, check_requests
from pulseframe.session import write_scratch_table, get_shared_folder
from pulseframe.sources.tables import read_table, table_path
from tests.support import assert_tables_equal


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name):
        QUERIES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("class_balance")
    assert "GreaterThanOrEqual(height,140)" in re.search("PushedFilters: .*", plan)[0]
    assert not re.search("ReadSchema: .*(gender|clinic_id)", plan)


def test_request_body_is_parsed_once_and_dropped_before_aggregation(plan_of):
    plan = plan_of("serving_features")
    assert plan.count("from_json(") == 1
    assert "first(body" not in plan and "SortAggregate" not in plan


def test_partial_top_k_runs_before_shuffle_by_clinic(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("highest_risk_patients"))


@pytest.mark.parametrize(
    "name",
    ["explain_predictions", "density_curves", "roc_curve", "backtest_saved_models"],
)
def test_plans_have_no_python_udfs_or_cross_joins(plan_of, name):
    assert not re.search(
        "EvalPython|CartesianProduct|BroadcastNestedLoopJoin", plan_of(name)
    )


def test_generated_methods_stay_within_jit_size_limit(spark, small_dir, capsys):
    requests = read_table(spark, small_dir, "api_requests")
    forms = read_table(spark, small_dir, "intake_forms")
    model = load_model(spark, table_path(small_dir, "saved_models"))
    longest_pipelines = [
        build_responses(check_requests(requests), model),
        build_responses(
            check_requests(requests),
            replace(
                model, encoding=Encoding.fit(read_clean_patients(spark, small_dir))
            ),
        ),
        score(check_forms_for_scoring(forms), model),
        clean_records(read_csv_records(spark, table_path(small_dir, "patient_lines"))),
    ]
    for df in longest_pipelines:
        df.collect()
        df.explain("codegen")
        assert (
            max(
                map(
                    int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
                )
            )
            <= 8000
        )


def test_broadcasts_only_within_row_limit(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, max_rows=9) is df
    assert broadcast_if_small(df, max_rows=10) is not df


def test_repartitions_only_when_fewer_partitions_than_cores(spark):
    num_cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=num_cores)
    assert ensure_min_partitions(partitioned_df) is partitioned_df
    assert (
        ensure_min_partitions(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == num_cores
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = write_scratch_table(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_exploration_scans_raw_records_three_times(
    spark, odd_dir, tmp_path, monkeypatch
):
    records = read_table(spark, odd_dir, "patients")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        explore, "read_as", lambda *_: records.mapInArrow(count_rows, records.schema)
    )
    explore.explore(spark, "", str(tmp_path)).collect()
    assert rows_read.value == 3 * records.count()


def test_scoring_writes_results_without_checkpoint(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", None)
    assert QUERIES["score_api_requests"](spark, odd_dir).count()


def test_lookup_join_salts_hot_key_and_preserves_all_rows(scattered):
    skewed_df = scattered.range(3000, numPartitions=16).selectExpr(
        "id", "IF(id % 2 = 0, NULL, id) AS k"
    )
    lookup_df = scattered.range(2000).selectExpr("nullif(id, 0) AS k", "-id AS value")
    joined_df = left_join_lookup(
        skewed_df, lookup_df, ["k"], max_broadcast=10, rows_per_salt=100
    )
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    expected = [(n, 0 if n % 2 == 0 else -n if n < 2000 else None) for n in range(3000)]
    assert sorted((row.id, row.value) for row in rows) == expected
    assert len({row.task for row in rows if row.k is None}) > 2


def test_approx_curve_areas_match_when_cut_points_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    broadcast_result = QUERIES["approx_curve_areas"](spark, odd_dir).toArrow()
    monkeypatch.setattr("pulseframe.operators.evaluation.MAX_BROADCAST_CUTS", 0)
    assert_tables_equal(
        QUERIES["approx_curve_areas"](spark, odd_dir).toArrow(), broadcast_result
    )


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
