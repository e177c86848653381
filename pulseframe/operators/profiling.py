"""Data profiling: column summaries, missing values, value counts, distribution shape and class balance."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.functions.choices import bucketize, first_match
from pulseframe.functions.numeric import finite_or_null, percent
from pulseframe.operators.frequencies import QUARTILES, Frequencies
from pulseframe.operators.reshape import explode_rows, top_k, fill_missing_rows

# Absolute skewness or excess kurtosis thresholds for moderate and high deviation from normality.
SHAPE_THRESHOLDS = (0.5, 1.0)
SHAPE_SEVERITIES = ("low", "moderate", "high")

# Majority-to-minority class ratio thresholds for mild and severe imbalance, and the recommendation for each level.
IMBALANCE_THRESHOLDS = (1.5, 3.0)
IMBALANCE_RECOMMENDATIONS = {
    "balanced": "none",
    "mild": "class_weights",
    "severe": "oversampling",
}


def describe_schema(df: DataFrame, descriptions: Mapping[str, str]) -> DataFrame:
    """Return one row per column with its position, type and description, plus the table's row and column counts."""
    columns = explode_rows(
        {
            "column_name": name,
            "ordinal": index,
            "data_type": dtype,
            "meaning": descriptions.get(name, "Not described"),
        }
        for index, (name, dtype) in enumerate(df.dtypes, start=1)
    )
    row_count_df = df.agg(F.count("*").alias("row_count"))
    return row_count_df.select(
        columns, "row_count", F.lit(len(df.columns)).alias("column_count")
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, range, mode, mean, quartiles and dispersion of each column's finite values in one scan.

    Quartiles are not interpolated, so those of a categorical code column are valid codes.
    """
    finite_df = df.select(
        *(finite_or_null(F.col(name)).alias(name) for name in columns)
    )
    stats = Frequencies.of(finite_df, columns, "column_name").describe(
        interpolate=False
    )
    return fill_missing_rows(stats, "column_name", columns, zeros=["n"]).select(
        "column_name",
        "n",
        "min_value",
        "max_value",
        "mode_value",
        "mean",
        *QUARTILES,
        F.expr("q3 - q1 AS iqr"),
        "std",
        "variance",
    )


def frequent_values(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Return each column's ``k`` most frequent values with counts and percentages. Ties rank the lower value first."""
    counts = Frequencies.of(df, columns, "column_name").table
    totals = counts.groupBy("column_name").agg(F.sum("row_count").alias("total"))
    top_values = top_k(counts, k, [F.desc("row_count"), "value"], by=["column_name"])
    return top_values.join(totals, "column_name").select(
        "column_name",
        "place",
        F.col("value").alias("column_value"),
        "row_count",
        percent("row_count", "total").alias("percent"),
    )


def aggregate_missing_totals(
    df: DataFrame,
    columns: Sequence[str],
    stages: Mapping[str, Column],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute subtotals for :func:`missing_counts` and any ``extra_aggs`` in one scan, grouped by stage membership."""
    dtypes = dict(df.dtypes)

    def build_counts_sql(name: str) -> str:
        nan_count = (
            f"count_if(isnan({name}))" if dtypes[name] in ("float", "double") else "0L"
        )
        return f"struct('{name}' AS column_name, count(*) - count({name}) AS null_count, {nan_count} AS nan_count)"

    return df.groupBy(
        *(condition.alias(f"in_{stage}") for stage, condition in stages.items())
    ).agg(
        F.count("*").alias("row_count"),
        F.expr(f"array({', '.join(map(build_counts_sql, columns))}) AS gaps"),
        *extra_aggs,
    )


def missing_counts(
    subtotals: DataFrame, columns: Sequence[str], stages: Iterable[str]
) -> DataFrame:
    """Return null and NaN counts per column and ``stage`` (a named filter) from :func:`aggregate_missing_totals`."""
    column_counts = subtotals.select("*", F.inline("gaps")).drop("gaps")
    all_column_counts = fill_missing_rows(
        column_counts, "column_name", columns, zeros=[]
    )

    def build_stage_totals(stage: str) -> dict:
        sums = {
            name: F.expr(f"sum(IF(in_{stage}, {name}, 0))")
            for name in ("null_count", "nan_count", "row_count")
        }
        return {"stage": stage, **sums}

    missing_count = F.col("null_count") + F.col("nan_count")
    return (
        all_column_counts.groupBy("column_name")
        .agg(explode_rows(map(build_stage_totals, stages)))
        .select(
            "stage",
            "column_name",
            "null_count",
            "nan_count",
            missing_count.alias("missing_count"),
            percent(missing_count, "row_count").alias("percent"),
        )
    )


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Unpivot same-typed ``columns`` into ``name_col`` and ``value_col``, and count the rows per non-null value."""
    unpivoted = df.unpivot(list(by), list(columns), name_col, value_col).where(
        F.col(value_col).isNotNull()
    )
    return unpivoted.groupBy(name_col, value_col, *by).agg(
        F.count("*").alias("row_count")
    )


def shape_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute and classify population skewness and excess kurtosis per ``measure``. Constant columns yield nulls."""

    def build_moments(name: str) -> dict:
        has_variance = f"min({name}) < max({name})"
        stats = {
            moment: F.expr(f"IF({has_variance}, {moment}({name}), NULL)")
            for moment in ("skewness", "kurtosis")
        }
        return {"measure": name, **stats}

    def classify_shape(
        statistic: Column, near_zero: str, positive: str, negative: str
    ) -> Column:
        return first_match(
            [
                (F.abs(statistic) < SHAPE_THRESHOLDS[0], near_zero),
                (statistic > 0, positive),
                (statistic < 0, negative),
            ]
        )

    skewness = F.col("skewness")
    kurtosis = F.col("kurtosis")
    return df.select(explode_rows(map(build_moments, columns))).withColumns(
        {
            "skew_type": classify_shape(
                skewness, "near_normal", "right_skewed", "left_skewed"
            ),
            "kurtosis_type": classify_shape(
                kurtosis, "mesokurtic", "leptokurtic", "platykurtic"
            ),
            "skew_severity": bucketize(
                F.abs(skewness), SHAPE_THRESHOLDS, SHAPE_SEVERITIES
            ),
            "kurtosis_severity": bucketize(
                F.abs(kurtosis), SHAPE_THRESHOLDS, SHAPE_SEVERITIES
            ),
            "needs_transform": F.abs(skewness) > SHAPE_THRESHOLDS[1],
        }
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Return one row per label (0 and 1) with its count and percentage, plus an assessment of the class imbalance."""
    counts = [F.count_if(F.col(label) == value) for value in (0, 1)]
    ratio = F.try_divide(F.greatest(*counts), F.least(*counts))
    class_stats = df.select(
        explode_rows(
            {
                label: value,
                "row_count": count,
                "percent": percent(count, sum(counts)),
                "imbalance_ratio": ratio,
            }
            for value, count in enumerate(counts)
        )
    )
    imbalance = F.coalesce("imbalance_ratio", F.lit(float("inf")))
    return class_stats.withColumns(
        {
            "verdict": bucketize(
                imbalance, IMBALANCE_THRESHOLDS, list(IMBALANCE_RECOMMENDATIONS)
            ),
            "advice": bucketize(
                imbalance,
                IMBALANCE_THRESHOLDS,
                list(IMBALANCE_RECOMMENDATIONS.values()),
            ),
        }
    )
