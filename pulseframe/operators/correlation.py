"""Single-pass Pearson correlations for many column pairs, using pairwise-complete observations."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.operators.reshape import union_all
from pulseframe.session import materialize


def lower_triangle(columns: Sequence[str]) -> list[tuple[str, str]]:
    """Pair each column with every column before it."""
    return [
        (later, earlier)
        for index, later in enumerate(columns)
        for earlier in columns[:index]
    ]


def correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]], coded: Collection[str] = ()
) -> DataFrame:
    """Return one row per pair with ``column_a``, ``column_b``, the complete-row count ``n`` and the ``correlation``.

    The correlation is null if either column is constant. NaN is treated as missing.

    Rows are grouped by missing-value pattern, and each pair pools the groups in which both of its columns are present.
    Central moments are used within and between groups to avoid precision loss when the variance is small relative to
    the mean. Low-cardinality columns listed in ``coded`` become grouping keys, which avoids aggregating their moments.
    """
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))

    def covariance_sql(a: str, b: str) -> str:
        return (
            "0D"
            if a in coded or b in coded
            else f"var_pop({a})" if a == b else f"covar_pop({a}, {b})"
        )

    moments = {
        "variance": [covariance_sql(name, name) for name in columns],
        **{
            stat: [name if name in coded else f"{stat}({name})" for name in columns]
            for stat in ("avg", "min", "max")
        },
    }
    numeric_df = df.selectExpr(
        *(f"nanvl(double({name}), NULL) AS {name}" for name in columns)
    )
    pattern_stats = numeric_df.groupBy(
        *(name if name in coded else F.isnull(name) for name in columns)
    ).agg(
        F.count("*").alias("n"),
        _array([covariance_sql(*pair) for pair in pairs]).alias("covariances"),
        *(_array(exprs).alias(moment) for moment, exprs in moments.items()),
    )

    pair = F.col("pair")
    column_indices = {
        side: _array([columns.index(names[i]) for names in pairs])[pair]
        for i, side in enumerate("ab")
    }
    moment_columns = (
        F.col(moment)[column_indices[side]].alias(f"{moment}_{side}")
        for moment in moments
        for side in "ab"
    )
    partial_stats = (
        materialize(pattern_stats.select("n", "covariances", *moments))
        .select("*", F.posexplode("covariances").alias("pair", "covariance"))
        .select("pair", "n", "covariance", *moment_columns)
        .dropna(subset=["avg_a", "avg_b"])
    )
    pooled_means = partial_stats.groupBy("pair").agg(
        *(F.expr(f"sum(n * avg_{side}) / sum(n) AS centre_{side}") for side in "ab")
    )
    all_pairs = df.sparkSession.range(len(pairs), numPartitions=1).selectExpr(
        "int(id) AS pair", "0L AS n"
    )

    def pooled_comoment_sql(within: str, a: str, b: str) -> str:
        return f"sum(n * ({within} + (avg_{a} - centre_{a}) * (avg_{b} - centre_{b})))"

    denominator = f"sqrt({pooled_comoment_sql('variance_a', 'a', 'a')} * {pooled_comoment_sql('variance_b', 'b', 'b')})"
    pearson = F.expr(
        f"try_divide({pooled_comoment_sql('covariance', 'a', 'b')}, {denominator})"
    )
    both_vary = F.expr("min(min_a) < max(max_a) AND min(min_b) < max(max_b)")
    pair_stats = (
        union_all([partial_stats.join(F.broadcast(pooled_means), "pair"), all_pairs])
        .groupBy("pair")
        .agg(F.sum("n").alias("n"), F.when(both_vary, pearson).alias("correlation"))
    )
    names = F.lit(columns)
    return pair_stats.select(
        *(names[column_indices[side]].alias(f"column_{side}") for side in "ab"),
        "n",
        "correlation",
    )


def _array(items: Sequence[str | int]) -> Column:
    return F.expr(f"array({', '.join(map(str, items))})")
