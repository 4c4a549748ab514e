"""Box plot statistics: quartiles, whiskers and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.operators.distributions import (
    column_value_counts,
    with_cumulative_weights,
    quantile,
    value_counts,
)
from rankloom.operators.joins import Lookup
from rankloom.operators.shaping import add_missing_column_rows, melt
from rankloom.operators.sketches import (
    aggregate_in_two_stages,
    quantile_estimate_sql,
    quantile_sketch,
)
from rankloom.schema import ROW_ID

# Named groups of columns that are plotted together.
BOX_PRESETS = {
    "price": ("price_usd",),
    "distance": ("orig_destination_distance",),
    "numerical": (
        "visitor_hist_adr_usd",
        "prop_location_score1",
        "prop_location_score2",
        "prop_log_historical_price",
        "srch_length_of_stay",
        "srch_booking_window",
        "srch_adults_count",
        "srch_children_count",
        "srch_room_count",
        "srch_query_affinity_score",
    ),
    "rating": ("visitor_hist_starrating", "prop_starrating", "prop_review_score"),
}
BOX_PRESETS["all"] = tuple(name for preset in BOX_PRESETS.values() for name in preset)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Whiskers extend up to 1.5 * IQR. The epsilon stops rounding error from flagging a value on the fence as an outlier.
_FENCE_DISTANCE_SQL = "1.5D * (q3 - q1) + 1e-9D"
_OUTLIER_SIDE_SQL = f"CASE WHEN q1 - value > {_FENCE_DISTANCE_SQL} THEN 'low' WHEN value - q3 > {_FENCE_DISTANCE_SQL} THEN 'high' END AS side"


def resolve_box_columns(columns: str | Sequence[str]) -> Sequence[str]:
    """Resolve a preset name to its columns, or return an explicit column list unchanged."""
    if not isinstance(columns, str):
        return columns
    if columns not in BOX_PRESETS:
        raise ValueError(
            f"unknown preset {columns!r}; choose from {list(BOX_PRESETS)} or list the columns"
        )
    return BOX_PRESETS[columns]


def _compute_quartiles(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    aggregates = [
        quantile(probability).alias(name) for name, probability in QUARTILES.items()
    ]
    return (
        with_cumulative_weights(counts_df, group_cols)
        .groupBy(*group_cols)
        .agg(*aggregates)
    )


def compute_group_box_stats(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact box plot statistics of ``value`` per group, ignoring null keys and null values."""
    counts_df = value_counts(df.dropna(subset=list(group_cols)), group_cols)
    return _compute_box_stats(
        counts_df, Lookup.of(_compute_quartiles(counts_df, group_cols), group_cols)
    )


def _build_quartile_lookup(counts_df: DataFrame, columns: Sequence[str]) -> Lookup:
    return Lookup(
        _compute_quartiles(counts_df, ["column_name"]),
        ["column_name"],
        size=len(columns),
    )


def _compute_box_stats(counts_df: DataFrame, quartile_lookup: Lookup) -> DataFrame:
    flagged_df = quartile_lookup.join(counts_df, salt_by="value").selectExpr(
        "*", _OUTLIER_SIDE_SQL
    )
    aggregates = [
        "sum(weight) AS value_count",
        *(f"max({name}) AS {name}" for name in QUARTILES),
        "min(IF(side IS NULL, least(value, q1), q1)) AS whisker_low",
        "max(IF(side IS NULL, greatest(value, q3), q3)) AS whisker_high",
        "sum(IF(side IS NULL, 0, weight)) AS outlier_count",
    ]
    return flagged_df.groupBy(*quartile_lookup.keys).agg(*map(F.expr, aggregates))


def compute_column_box_stats(
    df: DataFrame, columns: str | Sequence[str] = "all"
) -> DataFrame:
    """Compute exact box plot statistics for each column in a single scan."""
    columns = resolve_box_columns(columns)
    counts_df = column_value_counts(df, [], columns)
    stats_df = _compute_box_stats(counts_df, _build_quartile_lookup(counts_df, columns))
    return add_missing_column_rows(stats_df, columns).fillna(
        0, ["value_count", "outlier_count"]
    )


def find_column_outliers(
    df: DataFrame, columns: str | Sequence[str] = "all", row_id_col: str = ROW_ID
) -> DataFrame:
    """Return every value outside its column's whiskers, with ``side`` set to low or high."""
    columns = resolve_box_columns(columns)
    quartile_lookup = _build_quartile_lookup(
        column_value_counts(df, [], columns), columns
    )
    melted_df = melt(df, [row_id_col], columns, "double")
    flagged_df = quartile_lookup.join(melted_df, salt_by=row_id_col).selectExpr(
        "*", _OUTLIER_SIDE_SQL
    )
    return flagged_df.filter("side IS NOT NULL").select(
        "column_name", row_id_col, "value", "side"
    )


def approximate_quartiles(
    df: DataFrame, columns: str | Sequence[str] = "all"
) -> DataFrame:
    """Compute each column's exact count, min and max, and sketch-based quartiles (rank error well under 0.1%)."""
    columns = resolve_box_columns(columns)
    aggregates = {
        "value_count": ("count(*)", "sum({})"),
        "min_value": ("min(value)", "min({})"),
        "max_value": ("max(value)", "max({})"),
        "sketch": quantile_sketch("value"),
    }
    summary_df = aggregate_in_two_stages(
        melt(df, [], columns, "double"), ["column_name"], aggregates
    )
    quartile_exprs = [
        f"{quantile_estimate_sql('sketch', probability)} AS {name}"
        for name, probability in QUARTILES.items()
    ]
    report_df = summary_df.selectExpr(
        "column_name", "value_count", "min_value", *quartile_exprs, "max_value"
    )
    return add_missing_column_rows(report_df, columns).fillna(0, "value_count")
