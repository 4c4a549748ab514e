"""Streaming reports that are updated as impressions arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.relevance import display_order_score, relevance_label
from rankloom.operators.hotels import HotelRates, count_outcomes
from rankloom.operators.ndcg import DEFAULT_CUTOFF, compute_list_ndcg
from rankloom.operators.ordering import best_first, top_k
from rankloom.operators.profiling import position_bias, count_searches_per_month
from rankloom.operators.shaping import first_row_per_key, sum_by
from rankloom.schema import (
    HOTEL_ID,
    LOG_NAME,
    ROW_ID,
    SEARCH_ID,
    SEARCH_LIST_COLUMNS,
    TIME,
)
from rankloom.sources.increments import UpsertTable
from rankloom.sources.store import Workspace
from rankloom.streaming.job import IncrementalSearchReport, StreamJob


class PositionBiasMonitor(StreamJob):
    """Tracks click and booking rates by display position. The aggregate is small, so it uses Spark's state store."""

    output_mode = "complete"

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.report = workspace.table("position_bias")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return position_bias(stream_df)

    def store(self, batch_df: DataFrame, batch_tag: str) -> None:
        self.report.write(batch_df, batch_tag)

    def read(self) -> DataFrame:
        return self.report.read()


class HotelRateMonitor(StreamJob):
    """Tracks click and booking rates per hotel. Only counts are stored, since the prior changes with every batch."""

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.counts = UpsertTable(
            workspace.table("hotel_counts"), lambda df: sum_by(df, [HOTEL_ID])
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(HOTEL_ID, "random_bool", "click_bool", "booking_bool")

    def store(self, batch_df: DataFrame, batch_tag: str) -> None:
        self.counts.upsert(batch_tag, lambda: count_outcomes(batch_df))

    def read(self) -> DataFrame:
        rates = HotelRates.from_counts(self.counts.read())
        return rates.with_priors(rates.lookup.table).drop("ordered_impressions")


class MonthlySearchMonitor(IncrementalSearchReport):
    """Counts searches per month over the union of both logs. A late row with a lower ID can change a search's month."""

    report_keys = ("year", "month", "month_label")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(LOG_NAME, SEARCH_ID, ROW_ID, TIME)

    def condense(self, state_df: DataFrame) -> DataFrame:
        return first_row_per_key(state_df, [LOG_NAME, SEARCH_ID], [TIME])

    def tally(self, state_df: DataFrame) -> DataFrame:
        return count_searches_per_month(state_df)

    def read(self) -> DataFrame:
        return self.report.read().filter("train_searches + test_searches > 0")


class DailyNdcgMonitor(IncrementalSearchReport):
    """Tracks the daily mean NDCG@5 of the displayed order. Each search takes the date of its first row."""

    report_keys = ("search_date",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        search_date = F.col(TIME).cast("date").alias("search_date")
        return stream_df.select(
            SEARCH_ID, ROW_ID, search_date, "position", relevance_label().alias("label")
        )

    def condense(self, state_df: DataFrame) -> DataFrame:
        """Keep each search's top rows by display order, label and row ID; no others affect its NDCG or date."""
        orderings = F.posexplode(
            F.array(display_order_score(), "label", F.lit(0))
        ).alias("ordering", "score")
        top_rows_df = top_k(
            state_df.select("*", orderings),
            [SEARCH_ID, "ordering"],
            best_first(),
            DEFAULT_CUTOFF,
        )
        return top_rows_df.select(*state_df.columns).distinct()

    def tally(self, state_df: DataFrame) -> DataFrame:
        dates_df = first_row_per_key(state_df, [SEARCH_ID], ["search_date"]).dropna()
        ndcg_df = compute_list_ndcg(
            state_df, {"displayed": display_order_score()}, SEARCH_LIST_COLUMNS
        ).join(dates_df, SEARCH_ID)
        # Sum as decimals so that a retraction cancels exactly, regardless of intervening updates.
        ndcg_sum = F.sum(F.col("ndcg").cast("decimal(38, 18)"))
        return ndcg_df.groupBy("search_date").agg(
            F.count("*").alias("searches"), ndcg_sum.alias("ndcg_sum")
        )

    def read(self) -> DataFrame:
        daily_df = self.report.read().filter("searches > 0")
        return daily_df.selectExpr(
            "search_date", "searches", "double(ndcg_sum) / searches AS mean_ndcg"
        )
