"""Log cleaning for modelling: calendar features, price capping and missing value imputation."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.functions.calendar import extract_calendar_parts
from rankloom.operators.distributions import (
    column_value_counts,
    with_cumulative_weights,
    mean,
    value_at,
)
from rankloom.operators.shaping import existing_columns, union_tables
from rankloom.operators.sketches import (
    aggregate_in_two_stages,
    quantile_estimate_sql,
    quantile_sketch,
)
from rankloom.schema import COMPETITOR_COLUMNS, LOG_NAME, PRICE, TIME

# Fraction of the highest prices to cap; a few are wrong by a factor of thousands.
CAPPED_FRACTION = 0.03

# Most visitors have no history, so these columns are imputed with the mean.
MEAN_FILL_COLUMNS = ("visitor_hist_starrating", "visitor_hist_adr_usd")

# Fill values for nulls, each either below the column's valid range or neutral.
CONSTANT_FILLS = {
    "orig_destination_distance": -1,
    "prop_review_score": -1,
    "srch_query_affinity_score": -350,
    "prop_location_score2": 0,
    **dict.fromkeys(COMPETITOR_COLUMNS, 0),
}

# Fill values for the baseline, which require no fitted statistics.
SENTINEL_FILLS = {
    "orig_destination_distance": -10,
    "visitor_hist_starrating": -10,
    "visitor_hist_adr_usd": -10,
    "prop_review_score": -10,
    "srch_query_affinity_score": -350,
    "prop_location_score2": 0,
    **dict.fromkeys(COMPETITOR_COLUMNS, 0),
}


def fill_missing(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace nulls with each column's fill value, skipping columns that are not in ``df``."""
    applicable_fills = {
        name: fill_values[name] for name in existing_columns(df, list(fill_values))
    }
    return df.fillna(applicable_fills) if applicable_fills else df


def apply_cap(column: str, cap: float | None) -> Column:
    """Clip the column to at most ``cap``, preserving nulls. This is a no-op if ``cap`` is None."""
    return (
        F.col(column)
        if cap is None
        else F.when(F.col(column) > cap, cap).otherwise(F.col(column))
    )


@dataclass(frozen=True)
class CleaningStatistics:
    """Cleaning statistics fitted on a log. A statistic with no input values is left unset and has no effect."""

    price_cap: float | None = None
    means: Mapping[str, float] = field(default_factory=dict)

    def apply(self, log_df: DataFrame) -> DataFrame:
        """Cap prices, fill nulls and replace the timestamp with month, hour and weekday. Supports streaming."""
        transformed_df = log_df.withColumns(
            {PRICE: apply_cap(PRICE, self.price_cap), **extract_calendar_parts()}
        ).drop(TIME)
        return fill_missing(transformed_df, {**CONSTANT_FILLS, **self.means})

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the statistics to a single-row DataFrame for storage."""
        values = {"price_cap": self.price_cap, **self.means}
        columns = [
            F.lit(value).cast("double").alias(name) for name, value in values.items()
        ]
        return spark.range(1, numPartitions=1).select(*columns)

    @classmethod
    def from_table(cls, df: DataFrame) -> "CleaningStatistics":
        """Load the statistics from a DataFrame produced by ``to_table``."""
        values = df.first().asDict()
        return cls(values.pop("price_cap"), values)


def fit_cleaning(
    logs: Mapping[str, DataFrame], capped_share: float = CAPPED_FRACTION
) -> dict[str, CleaningStatistics]:
    """Fit separate cleaning statistics for each named log, scanning each log once.

    The price cap is exact: of n sorted prices, it is the one followed by floor(capped_share * n) others.
    """
    if not 0 <= capped_share < 1:
        raise ValueError(
            f"capped_share must be at least 0 and below 1, not {capped_share}"
        )
    union_df = union_tables(logs, LOG_NAME)
    group_cols = [LOG_NAME, "column_name"]
    counts_df = column_value_counts(
        union_df, [LOG_NAME], existing_columns(union_df, [PRICE, *MEAN_FILL_COLUMNS])
    )
    # Use decimal arithmetic so floating-point error cannot push an integer product down before the floor.
    cap = value_at(f"weight_total - floor({capped_share:.12f}BD * weight_total) - 1")
    stats_rows = (
        with_cumulative_weights(counts_df, group_cols)
        .groupBy(*group_cols)
        .agg(cap.alias("cap"), mean().alias("mean"))
        .collect()
    )

    stats_by_log = {}
    for name in logs:
        column_stats = {
            row.column_name: row for row in stats_rows if row[LOG_NAME] == name
        }
        means = {
            column: column_stats[column].mean
            for column in MEAN_FILL_COLUMNS
            if column in column_stats
        }
        stats_by_log[name] = CleaningStatistics(
            column_stats[PRICE].cap if PRICE in column_stats else None, means
        )
    return stats_by_log


def clean_and_union_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Clean each log with its own statistics and union the results, tagged with ``log_name``."""
    stats_by_log = fit_cleaning(logs)
    return union_tables(
        {name: stats_by_log[name].apply(log_df) for name, log_df in logs.items()},
        LOG_NAME,
    )


def approximate_price_caps(
    logs: Mapping[str, DataFrame], capped_share: float = CAPPED_FRACTION
) -> dict[str, float | None]:
    """Estimate each log's price cap with a sketch (rank error well under 0.1%), without shuffling raw prices."""
    prices_df = union_tables(
        {name: log_df.select(PRICE) for name, log_df in logs.items()}, LOG_NAME
    )
    sketches_df = aggregate_in_two_stages(
        prices_df, [LOG_NAME], {"sketch": quantile_sketch(PRICE)}
    )
    caps_df = sketches_df.selectExpr(
        LOG_NAME, quantile_estimate_sql("sketch", 1 - capped_share)
    )
    return dict.fromkeys(logs) | dict(caps_df.collect())
