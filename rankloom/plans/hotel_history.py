"""A persisted hotel table that is updated incrementally from impression batches without rereading earlier ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.operators.hotels import (
    POSITION_FEATURES,
    RATE_FEATURES,
    ordered_position,
    count_outcomes,
    compute_position_features,
    with_rates,
)
from rankloom.schema import HOTEL_ID
from rankloom.sources.increments import UpsertTable
from rankloom.sources.store import Workspace

_COUNT_COLUMNS = (
    "impressions",
    "booking_count",
    "ordered_impressions",
    "ordered_clicks",
)


def _merge_counts(
    counts: DataFrame, keys: tuple[str, ...] = (HOTEL_ID, "position")
) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.min("first_version").alias("first_version"),
        F.max("last_version").alias("last_version"),
    )


class HotelHistory:
    """Outcome counts per hotel and display position in non-randomized traffic.

    Rates, means and exact medians cannot be merged across batches, so they are derived from these additive counts.
    """

    def __init__(self, workspace: Workspace) -> None:
        self.counts = UpsertTable(workspace.table("hotel_history"), _merge_counts)

    def merge(self, batch_id: str, impressions_df: DataFrame) -> None:
        """Upsert a batch of labelled impressions. Merging the same ``batch_id`` again is a no-op."""
        version = F.lit(self.counts.stored.last_number() + 1)
        counts = count_outcomes(
            impressions_df, [HOTEL_ID, ordered_position().alias("position")]
        )
        self.counts.upsert(
            batch_id,
            lambda: counts.withColumns(
                {"first_version": version, "last_version": version}
            ),
        )

    def statistics(self) -> DataFrame:
        """Return each hotel's rates, position features and ``merge_action`` for the latest batch."""
        counts = self.counts.read()
        latest_version = self.counts.stored.latest().number
        positions_df = counts.filter("position IS NOT NULL").selectExpr(
            HOTEL_ID, "position AS value", "impressions AS weight"
        )
        merge_action = (
            F.when(F.col("first_version") == latest_version, "inserted")
            .when(F.col("last_version") == latest_version, "updated")
            .otherwise("kept")
        )
        hotels_df = with_rates(_merge_counts(counts, (HOTEL_ID,))).join(
            compute_position_features(positions_df), HOTEL_ID, "left"
        )
        return hotels_df.select(
            HOTEL_ID,
            "impressions",
            *RATE_FEATURES,
            *POSITION_FEATURES,
            merge_action.alias("merge_action"),
        )
