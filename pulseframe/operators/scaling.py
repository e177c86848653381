"""Feature standardization using the mean and sample standard deviation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Merging partial aggregates can give a constant column a standard deviation of this order, relative to its mean.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Scaling:
    """The fitted mean and standard deviation of each feature, in the order of ``features``."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    def _formulas(self) -> list[str]:
        return [
            f"({name} - ({mean!r}D)) * {1 / std!r}D" if std else "0D"
            for name, mean, std in zip(
                self.features, self.means, self.stds, strict=True
            )
        ]

    def as_columns(self, prefix: str = "scaled_") -> list[Column]:
        """Return one standardized column per feature. Zero-variance features are set to 0."""
        return [
            F.expr(f"{formula} AS {prefix}{name}")
            for name, formula in zip(self.features, self._formulas())
        ]

    def as_array(self) -> Column:
        """Return the standardized features as a single array column."""
        return F.expr(f"array({', '.join(self._formulas())})")


def fit_scaling(df: DataFrame, features: Sequence[str]) -> Scaling:
    """Fit the scaling of ``features`` in one pass. With fewer than two rows, the standard deviation is 0."""
    return fit_scaling_with_aggregates(df, features, [])[0]


def fit_scaling_with_aggregates(
    df: DataFrame, features: Sequence[str], aggregates: Sequence[Column]
) -> tuple[Scaling, tuple]:
    """Fit the scaling like :func:`fit_scaling` and compute additional ``aggregates`` in the same pass."""

    def aggregate_features(statistic: str) -> Column:
        return F.expr(
            f"array({', '.join(f'coalesce({statistic}({name}), 0D)' for name in features)})"
        )

    means, raw_stds, *values = df.agg(
        aggregate_features("avg"), aggregate_features("stddev_samp"), *aggregates
    ).first()
    stds = (
        std if std > ROUNDING_TOLERANCE * abs(mean) else 0.0
        for mean, std in zip(means, raw_stds)
    )
    return Scaling(tuple(features), tuple(means), tuple(stds)), tuple(values)
