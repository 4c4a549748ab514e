"""Feature standardization to zero mean and unit variance."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.functions.sql_text import double, quoted

# Summing the same imputed value millions of times accumulates floating-point error in one direction. To avoid this,
# split each value into a rounded part, which sums exactly, and a residual small enough for the error to be negligible.
_ROUNDED_VALUE_SQL = "rint(value * 65536) / 65536"

_MAX_PARTITIONS = 1_000_000


@dataclass(frozen=True)
class Scaling:
    """Standardization parameters: the mean (``centers``) and standard deviation (``spreads``) of each feature."""

    names: Sequence[str]
    centers: Sequence[float]
    spreads: Sequence[float]

    @classmethod
    def identity(cls, feature_names: Sequence[str]) -> "Scaling":
        """Return a scaling that leaves values unchanged."""
        return cls(
            feature_names, [0.0] * len(feature_names), [1.0] * len(feature_names)
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their standardized values, preserving nulls."""
        scaled_exprs = {
            name: f"({quoted(name)} - {double(mean)}) / {double(stddev)} AS {quoted(name)}"
            for name, mean, stddev in zip(self.names, self.centers, self.spreads)
        }
        return df.selectExpr(
            *(scaled_exprs.get(name, quoted(name)) for name in df.columns)
        )


def fit_scaling(
    df: DataFrame, vector_col: Column | str, feature_names: Sequence[str]
) -> Scaling:
    """Compute the mean and population standard deviation of each feature in a vector, ignoring nulls.

    A constant feature is centred on its value and given a scale of 1, so it standardizes to exactly 0.
    """
    # Coalesce splits the explode loop from the wide scan; fused, their generated code would be too large to compile.
    vectors_df = df.select(vector_col).toDF("vector").coalesce(_MAX_PARTITIONS)
    moments_df = (
        vectors_df.select(F.posexplode_outer("vector").alias("feature", "value"))
        .filter("value IS NOT NULL")
        .groupBy("feature")
        .agg(
            F.expr(
                f"IF(min(value) = max(value), min(value), avg({_ROUNDED_VALUE_SQL}) + avg(value - {_ROUNDED_VALUE_SQL})) AS center"
            ),
            F.expr("IF(min(value) = max(value), 1D, stddev_pop(value)) AS spread"),
        )
    )
    means = [0.0] * len(feature_names)
    stddevs = [1.0] * len(feature_names)
    for feature_idx, mean, stddev in moments_df.collect():
        means[feature_idx], stddevs[feature_idx] = mean, stddev or 1.0
    return Scaling(feature_names, means, stddevs)
