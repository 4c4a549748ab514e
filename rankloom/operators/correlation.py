"""Pairwise correlations between nullable columns, computed in a single scan.

Spark's ``corr`` needs one aggregate per pair (over a thousand for a log), and MLlib's correlation matrix does not
support pairwise deletion of nulls. Instead, tasks compute central moments with NumPy, which are merged in two stages.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.models.records import FAN_IN, to_feature_matrix
from rankloom.operators.shaping import feature_vector
from rankloom.sources.tables import create_small_df

# Moments layout for a column pair: the row count; each column's origin, mean relative to that origin and centred sum
# of squares; and the sum of cross products. The origin is one of the column's own values, so a common offset costs
# no precision and a constant column shifts to exactly 0.
_ROWS = 0
_ORIGINS = slice(1, 3)
_MEANS = slice(3, 5)
_SUMS = slice(5, 8)
_NUM_MOMENTS = _SUMS.stop
_MOMENTS_SCHEMA = "moments array<double>"
_REPORT_SCHEMA = (
    "column_a string, column_b string, row_count bigint, correlation double"
)


def _compute_moments(values: np.ndarray) -> np.ndarray:
    """Compute the moments of every pair of matrix columns, using the rows where neither is NaN."""
    moments = []
    for col_index in range(values.shape[1] - 1):
        columns = np.ascontiguousarray(
            values[~np.isnan(values[:, col_index]), col_index:].T
        )
        valid_mask = ~np.isnan(columns[1:])
        if not valid_mask.size:
            moments.append(np.zeros((_NUM_MOMENTS, len(valid_mask))))
            continue
        pair_values = np.stack(np.broadcast_arrays(columns[:1], columns[1:]))
        row_counts = valid_mask.sum(axis=1)
        origins = np.nan_to_num(
            pair_values[:, np.arange(len(valid_mask)), valid_mask.argmax(axis=1)]
        )
        pair_values = np.where(valid_mask, pair_values - origins[..., None], 0)
        means = pair_values.sum(axis=2) / np.maximum(row_counts, 1)
        pair_values = (pair_values - means[..., None]) * valid_mask
        moments.append(
            np.vstack(
                [
                    row_counts,
                    origins,
                    means,
                    np.vecdot(pair_values, pair_values),
                    np.vecdot(*pair_values),
                ]
            )
        )
    return np.hstack(moments)


def _merge_moments(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge the moments of two disjoint sets of rows (Chan, Golub and LeVeque, 1979)."""
    row_counts = one[_ROWS] + other[_ROWS]
    other_weight = other[_ROWS] / np.maximum(row_counts, 1)
    mean_deltas = other[_ORIGINS] - one[_ORIGINS] + other[_MEANS] - one[_MEANS]
    correction = (
        one[_ROWS]
        * other_weight
        * np.vstack([mean_deltas**2, mean_deltas.prod(axis=0)])
    )
    merged = np.vstack(
        [
            row_counts,
            one[_ORIGINS],
            one[_MEANS] + other_weight * mean_deltas,
            one[_SUMS] + other[_SUMS] + correction,
        ]
    )
    return np.where(one[_ROWS] > 0, merged, other)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` and Pearson ``correlation`` for each column pair, over rows where both are non-null.

    The correlation is null if either column is constant over those rows.
    """
    pairs = list(combinations(columns, 2))
    num_columns = len(columns)
    if not pairs:
        raise ValueError("a correlation needs two columns")

    def merge_partials(partials: Iterable[np.ndarray]) -> np.ndarray:
        return reduce(
            _merge_moments,
            (partial.reshape(_NUM_MOMENTS, -1) for partial in partials),
            np.zeros((_NUM_MOMENTS, len(pairs))),
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "moments": [
                    merge_partials(
                        _compute_moments(to_feature_matrix(batch[0], num_columns))
                        for batch in batches
                    ).ravel()
                ]
            }
        )

    def merge_group(partials: pa.Table) -> pa.Table:
        return pa.table(
            {"moments": [merge_partials(partials["moments"].to_numpy()).ravel()]}
        )

    partials_df = df.select(feature_vector(columns).alias("values")).mapInArrow(
        aggregate_partition, _MOMENTS_SCHEMA
    )
    grouped = partials_df.withColumn("group", F.spark_partition_id() % FAN_IN).groupBy(
        "group"
    )
    moments = merge_partials(
        grouped.applyInArrow(merge_group, _MOMENTS_SCHEMA)
        .toArrow()["moments"]
        .to_numpy()
    )
    *sums_of_squares, cross_products = moments[_SUMS]
    report_rows = [
        (
            *pair,
            int(count),
            float(np.clip(cross_product / denominator, -1, 1)) if denominator else None,
        )
        for pair, count, cross_product, denominator in zip(
            pairs, moments[_ROWS], cross_products, np.sqrt(sums_of_squares).prod(axis=0)
        )
    ]
    return create_small_df(df.sparkSession, report_rows, _REPORT_SCHEMA)
