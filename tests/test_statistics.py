"""Tests for the distribution operators, using NumPy and pandas as references."""

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pulseframe.operators.correlation import correlations, lower_triangle
from pulseframe.operators.densities import density
from pulseframe.operators.frequencies import Frequencies
from pulseframe.operators.histograms import automatic_bin_count, histogram
from pulseframe.operators.indexing import fit_labels
from pulseframe.operators.outliers import Fence, box_statistics, clip, fit_fences
from pulseframe.operators.profiling import class_balance
from pulseframe.operators.reshape import create_small_table
from pulseframe.operators.running_totals import ROWS_PER_BUCKET, running_totals
from pulseframe.operators.scaling import fit_scaling
from pulseframe.plans.cleaning import table_overview
from tests.brute_force import gaussian_density


def make_frequencies(spark, values):
    return Frequencies.of(create_small_table(spark, zip(values), "x double"), ["x"])


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("slice_rows", [7, 1000])
def test_running_totals_are_independent_of_bucket_size(spark, descending, slice_rows):
    rng = np.random.default_rng(0)
    groups = {
        "packed": 0.5 + np.arange(150) * 1e-15,
        "wide": [-math.inf, *rng.normal(0, 1e6, 40), math.inf],
        "single": [0.5],
        None: rng.random(20),
    }
    rows = [
        (key, value, int(rng.integers(0, 5)))
        for key, values in groups.items()
        for value in values
    ]
    expected = set()
    for key in groups:
        values, counts = zip(
            *sorted((row[1:] for row in rows if row[0] == key), reverse=descending)
        )
        cumulative_rows = zip(values, np.cumsum(counts), [*counts[1:], None])
        expected |= {
            (key, value, running_n, sum(counts), next_n)
            for value, running_n, next_n in cumulative_rows
        }

    counts_df = create_small_table(spark, rows, "key string, value double, n bigint")
    totals_df = running_totals(
        counts_df, ["key"], "value", ["n"], descending, slice_rows
    )
    actual = totals_df.select(
        "key", "value", "running_n", "total_n", "next_n"
    ).collect()
    assert len(actual) == len(rows) and set(map(tuple, actual)) == expected


def test_quartiles_are_exact_across_multiple_buckets(spark):
    num_rows = 3 * ROWS_PER_BUCKET + 2
    values = np.where(np.arange(num_rows) % 3 == 0, 400.0, np.sqrt(np.arange(num_rows)))
    df = spark.range(num_rows).selectExpr("IF(id % 3 = 0, 400D, sqrt(id)) AS x")
    row = Frequencies.of(df, ["x"]).describe().first()
    assert (
        row.distinct_values > ROWS_PER_BUCKET
        and row.n == num_rows
        and row.mode_value == 400
    )
    assert [row.q1, row.median, row.q3] == pytest.approx(
        np.quantile(values, [0.25, 0.5, 0.75]), rel=1e-14
    )
    assert [row.mean, row.std] == pytest.approx([values.mean(), values.std(ddof=1)])


def test_box_statistics_ignore_null_and_nan(spark):
    frequencies = make_frequencies(spark, [1, 2, 3, 4, 5, 100, None, math.nan])
    stats = box_statistics(frequencies).first()
    assert (stats.n, stats.q1, stats.median, stats.q3) == (6, 2.25, 3.5, 4.75)
    assert (
        stats.whisker_low,
        stats.whisker_high,
        stats.fliers_low,
        stats.fliers_high,
    ) == (1, 5, 0, 1)
    assert fit_fences(frequencies, ["x"]) == {"x": (-1.5, 8.5)}


def test_null_key_forms_separate_group(spark):
    df = create_small_table(spark, [(None, 1), (None, 3), (7, 5)], "site int, x double")
    site_frequencies = Frequencies.of(df, ["x"], by=["site"])
    assert {
        row.site: row.median for row in box_statistics(site_frequencies).collect()
    } == {None: 2, 7: 5}
    bins = (
        histogram(site_frequencies, 2)
        .orderBy("site", "bin_no")
        .select("site", "bin_low", "row_count")
        .collect()
    )
    assert list(map(tuple, bins)) == [
        (None, 1, 1),
        (None, 2, 1),
        (7, 4.5, 0),
        (7, 5, 1),
    ]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_overview_matches_parquet_schema_and_row_count(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    arrow_table = pq.read_table(f"{data_dir}/patients.parquet")
    spark_types = {"int64": "bigint", "int32": "int"}
    overview_df = table_overview(spark, data_dir)
    assert list(map(tuple, overview_df.drop("meaning").collect())) == [
        (
            field.name,
            position,
            spark_types.get(str(field.type), "double"),
            arrow_table.num_rows,
            arrow_table.num_columns,
        )
        for position, field in enumerate(arrow_table.schema, start=1)
    ]
    assert overview_df.select("meaning").distinct().count() == arrow_table.num_columns


def test_whisker_never_ends_inside_interquartile_range(spark):
    stats = box_statistics(make_frequencies(spark, [1, 1, 1, 101])).first()
    assert stats.whisker_high == stats.q3 == 26


def test_clipping_preserves_null_and_nan(spark):
    df = create_small_table(
        spark, zip([-math.inf, -1.5, 3, 100, None, math.nan]), "x double"
    )
    *clipped, nan = (row.x for row in clip(df, {"x": Fence(-1.5, 8.5)}).collect())
    assert clipped == [-1.5, -1.5, 3, 8.5, None] and math.isnan(nan)


@pytest.mark.parametrize("draw", ["standard_normal", "random", "standard_cauchy"])
def test_automatic_histogram_matches_numpy(spark, draw):
    values = getattr(np.random.default_rng(1), draw)(500)
    counts, edges = np.histogram(values, "auto")
    bins = histogram(make_frequencies(spark, values)).orderBy("bin_no").toPandas()
    assert bins.row_count.tolist() == counts.tolist()
    assert [*bins.bin_low, bins.bin_high.iloc[-1]] == pytest.approx(edges)


def test_bin_count_is_exact_for_a_power_of_two(spark):
    schema = "n long, min_value double, max_value double, q1 double, q3 double"
    summary_df = create_small_table(spark, [(2**29, 0, 1, 0, 1e9)], schema)
    assert summary_df.select(automatic_bin_count()).first()[0] == 30


@pytest.mark.parametrize(("cells", "tolerance"), [(None, 1e-12), (16, 5e-4)])
def test_density_with_extreme_outlier_and_point_mass(spark, cells, tolerance):
    values = np.concatenate(
        [np.random.default_rng(2).normal(size=2000), np.zeros(1000), [60.0]]
    )
    curve = (
        density(make_frequencies(spark, values), 200, cells_per_bandwidth=cells)
        .orderBy("point_no")
        .toPandas()
    )
    expected = gaussian_density(values, np.linspace(values.min(), 60, 200))
    assert curve.density.to_numpy() == pytest.approx(
        expected, abs=tolerance * expected.max()
    )


@pytest.mark.parametrize("coded", [(), ("code", "flat")])
def test_correlations_use_pairwise_complete_rows(spark, coded):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {"x": rng.normal(170, 8, 300), "code": rng.integers(1, 4, 300) * 1.0}
    )
    pdf["flat"], pdf["void"] = 0.1, np.nan
    pdf["y"] = pdf.x * pdf.code + rng.normal(size=300)
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    expected = pdf.corr()
    rows = correlations(
        spark.createDataFrame(pdf), lower_triangle(list(pdf)), coded
    ).collect()
    assert len(rows) == 10
    for a, b, n, correlation in rows:
        assert n == len(pdf[[a, b]].dropna())
        assert correlation == (
            None if {a, b} & {"flat", "void"} else pytest.approx(expected[a][b])
        )


@pytest.mark.parametrize("coded", [(), ("label",)])
def test_correlations_of_near_constant_columns(spark, coded):
    df = spark.range(100_000).selectExpr(
        "id % 2 AS label",
        "IF(id = 1, 18252, 18251) / 365 AS age",
        "70.1D + label * 1e-6 AS weight",
    )
    pdf = df.toPandas()
    for a, b, _, correlation in correlations(
        df, lower_triangle(df.columns), coded
    ).collect():
        assert correlation == pytest.approx(np.corrcoef(pdf[a], pdf[b])[0, 1], rel=1e-5)


@pytest.mark.parametrize(
    ("ones", "verdict"), [(14, "balanced"), (15, "mild"), (30, "severe"), (0, "severe")]
)
def test_class_imbalance_severity(spark, ones, verdict):
    labels_df = create_small_table(
        spark, zip([0] * 10 + [1] * ones + [None, 9]), "label int"
    )
    class_counts = class_balance(labels_df, "label").collect()
    assert [(row.row_count, row.verdict) for row in class_counts] == [
        (10, verdict),
        (ones, verdict),
    ]


def test_labels_are_ordered_by_frequency_then_name(spark):
    df = create_small_table(
        spark, zip(["c", "b", "b", "a", None, None, None]), "kind string"
    )
    assert fit_labels(df, ["kind"]) == {("kind",): ("b", "a", "c")}
    with pytest.raises(ValueError, match="more than 2 labels"):
        fit_labels(df, ["kind"], max_labels=2)


def test_constant_feature_scales_to_zero_across_partitions(spark):
    df = spark.range(0, 1001, numPartitions=7).select(
        "id", F.lit(18251 / 365).alias("flat")
    )
    scaling = fit_scaling(df, ["id", "flat"])
    assert scaling.stds == (pytest.approx(np.arange(1001).std(ddof=1)), 0)
    assert df.where("id = 500").select(scaling.as_array()).first()[0] == [0, 0]
