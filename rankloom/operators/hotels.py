"""Per-hotel features: click and booking rates, display position statistics, and attribute statistics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.functions.relevance import is_ordered_traffic, is_set
from rankloom.operators.cleaning import CONSTANT_FILLS, fill_missing
from rankloom.operators.distributions import column_value_counts, describe, value_counts
from rankloom.operators.joins import Lookup
from rankloom.operators.sketches import (
    aggregate,
    aggregate_in_two_stages,
    quantile_estimate_sql,
    quantile_sketch,
)
from rankloom.operators.skew import transform_with_skew_handling
from rankloom.schema import HOTEL_ID, ROW_ID
from rankloom.sources.scratch import checkpoint_rows

HOTEL_ATTRIBUTES = (
    "prop_starrating",
    "prop_review_score",
    "prop_location_score1",
    "prop_location_score2",
)
_STATISTICS = ("mean", "median", "std")

RATE_FEATURES = ("book_probability", "click_probability")
POSITION_FEATURES = tuple(f"position_{statistic}" for statistic in _STATISTICS)
ATTRIBUTE_FEATURES = tuple(
    f"{name}_{statistic}" for name in HOTEL_ATTRIBUTES for statistic in _STATISTICS
)

# Sentinel for an attribute statistic that has too few values to be computed.
UNDEFINED_FILL_VALUE = -1.0


def count_outcomes(
    log_df: DataFrame, keys: Sequence[Column | str] = (HOTEL_ID,)
) -> DataFrame:
    """Count impressions, bookings and clicks, per hotel by default. Counts are additive across parts of a log."""
    return log_df.groupBy(*keys).agg(
        F.count("*").alias("impressions"),
        F.count_if(is_set("booking_bool")).alias("booking_count"),
        F.count_if(is_ordered_traffic()).alias("ordered_impressions"),
        F.count_if(is_ordered_traffic() & is_set("click_bool")).alias("ordered_clicks"),
    )


def with_rates(counts_df: DataFrame) -> DataFrame:
    """Add booking and click rates to the output of ``count_outcomes``.

    Clicks in randomized lists are a weak signal, so only clicks in ordered traffic are counted, although the
    denominator is all impressions. The click rate is null if there is no ordered traffic.
    """
    return counts_df.selectExpr(
        "*",
        "booking_count / impressions AS book_probability",
        "IF(ordered_impressions > 0, ordered_clicks / impressions, NULL) AS click_probability",
    )


@dataclass(frozen=True)
class HotelRates:
    """Per-hotel booking and click rates, with priors equal to the unweighted mean of each rate's non-null values."""

    lookup: Lookup
    priors: dict[str, float | None]

    @classmethod
    def from_counts(cls, counts_df: DataFrame) -> "HotelRates":
        """Compute the rates from the output of ``count_outcomes``."""
        return cls.from_table(with_rates(counts_df))

    @classmethod
    def from_table(cls, hotels_df: DataFrame) -> "HotelRates":
        """Load rates from a DataFrame with one row per hotel, checkpointing it with all its columns as ``lookup``."""
        checkpointed_df = checkpoint_rows(hotels_df)
        num_hotels, *priors = checkpointed_df.agg(
            F.count("*"), *map(F.avg, RATE_FEATURES)
        ).first()
        return cls(
            Lookup(checkpointed_df, [HOTEL_ID], num_hotels),
            dict(zip(RATE_FEATURES, priors)),
        )

    @classmethod
    def fit(cls, log_df: DataFrame) -> "HotelRates":
        """Compute the rates from a labelled log."""
        return cls.from_counts(count_outcomes(log_df))

    def features(self) -> DataFrame:
        """Return the ID and both rates of each known hotel. Undefined rates are null."""
        return self.lookup.table.select(HOTEL_ID, *RATE_FEATURES)

    def with_priors(self, df: DataFrame) -> DataFrame:
        """Fill null rates with their priors."""
        return fill_missing(
            df,
            {rate: prior for rate, prior in self.priors.items() if prior is not None},
        )

    def apply(self, df: DataFrame, salt_by: str = ROW_ID) -> DataFrame:
        """Join both hotel rates onto every row, falling back to the priors."""
        rates_lookup = Lookup(self.features(), [HOTEL_ID], self.lookup.size)
        return self.with_priors(rates_lookup.join(df, salt_by=salt_by))


def ordered_position() -> Column:
    """Return the display position for ordered traffic, or null for randomized lists."""
    return F.when(is_ordered_traffic(), F.col("position").cast("double"))


def compute_position_features(position_counts_df: DataFrame) -> DataFrame:
    """Compute the reciprocal mean and median (higher is better) and the std from per-hotel position counts."""
    return describe(position_counts_df, [HOTEL_ID]).selectExpr(
        HOTEL_ID,
        "try_divide(1, mean) AS position_mean",
        "try_divide(1, median) AS position_median",
        "std AS position_std",
    )


def compute_position_statistics(log_df: DataFrame) -> DataFrame:
    """Apply ``compute_position_features`` to the ordered traffic in a labelled log."""
    positions_df = log_df.filter(is_ordered_traffic()).select(
        HOTEL_ID, ordered_position().alias("value")
    )
    return compute_position_features(value_counts(positions_df, [HOTEL_ID]))


def _fill_missing_attributes(logs_df: DataFrame) -> DataFrame:
    return fill_missing(logs_df.select(HOTEL_ID, *HOTEL_ATTRIBUTES), CONSTANT_FILLS)


def compute_attribute_statistics(logs_df: DataFrame) -> DataFrame:
    """Compute each attribute's mean, exact median and sample std per hotel, including imputed values."""
    group_cols = [HOTEL_ID, "column_name"]
    counts_df = column_value_counts(
        _fill_missing_attributes(logs_df), [HOTEL_ID], HOTEL_ATTRIBUTES
    )
    pivot_exprs = [
        F.expr(
            f"max(IF(column_name = '{name}', {statistic}, NULL)) AS {name}_{statistic}"
        )
        for name in HOTEL_ATTRIBUTES
        for statistic in _STATISTICS
    ]
    stats_df = describe(counts_df, group_cols).groupBy(HOTEL_ID).agg(*pivot_exprs)
    return stats_df.fillna(UNDEFINED_FILL_VALUE, ATTRIBUTE_FEATURES)


def approximate_attribute_medians(
    logs_df: DataFrame, sketch_size: int = 1_024
) -> DataFrame:
    """Compute each hotel's impression count and sketch-based attribute medians (rank error well under 1%)."""
    aggregates = {"impressions": ("count(*)", "sum({})")}
    aggregates |= {
        name: quantile_sketch(name, sketch_size) for name in HOTEL_ATTRIBUTES
    }
    sketches_df = transform_with_skew_handling(
        _fill_missing_attributes(logs_df),
        [HOTEL_ID],
        ordinary=lambda df: aggregate(df, [HOTEL_ID], aggregates),
        hot=lambda df: aggregate_in_two_stages(df, [HOTEL_ID], aggregates),
    )
    median_exprs = [
        f"coalesce({quantile_estimate_sql(name, 0.5)}, {UNDEFINED_FILL_VALUE}) AS {name}_median"
        for name in HOTEL_ATTRIBUTES
    ]
    return sketches_df.selectExpr(HOTEL_ID, "impressions", *median_exprs)
