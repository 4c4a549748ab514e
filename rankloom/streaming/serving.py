"""Streaming feature enrichment and ranking of unlabelled impressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.offers import starrating_diff, usd_diff
from rankloom.models.trees import TreeEnsemble
from rankloom.operators.cleaning import CleaningStatistics, fit_cleaning
from rankloom.operators.hotels import RATE_FEATURES, HotelRates, count_outcomes
from rankloom.operators.ndcg import DEFAULT_CUTOFF
from rankloom.operators.ordering import best_first, top_k
from rankloom.schema import CALENDAR_FEATURES, HOTEL_ID, PRICE, ROW_ID, SEARCH_ID, TRAIN
from rankloom.sources.increments import UpsertTable, create_append_table
from rankloom.sources.store import Workspace
from rankloom.streaming.job import StreamJob


class ScoringFeatures(StreamJob):
    """Adds calendar features, cleaned prices, offer comparisons and hotel rates to each impression.

    The statistics are fitted on ``train`` and persisted when the workspace is first used. A restarted job
    therefore transforms new rows exactly like earlier ones, even if the labelled log has since grown.
    """

    def __init__(self, workspace: Workspace, train: DataFrame) -> None:
        super().__init__(workspace)
        statistics_df = workspace.table("cleaning_statistics").read_or_build(
            lambda: fit_cleaning({TRAIN: train})[TRAIN].to_table(workspace.spark)
        )
        counts_df = workspace.table("hotel_counts").read_or_build(
            lambda: count_outcomes(train)
        )
        self.cleaning = CleaningStatistics.from_table(statistics_df)
        self.rates = HotelRates.from_counts(counts_df)
        self.features = create_append_table(workspace.table("scoring_features"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        comparisons = (
            starrating_diff().alias("starrating_diff"),
            usd_diff().alias("usd_diff"),
        )
        return self.cleaning.apply(stream_df).select(
            ROW_ID, SEARCH_ID, HOTEL_ID, *CALENDAR_FEATURES, PRICE, *comparisons
        )

    def store(self, batch_df: DataFrame, batch_tag: str) -> None:
        self.features.upsert(
            batch_tag,
            lambda: self.rates.apply(batch_df).select(
                *batch_df.columns, *RATE_FEATURES
            ),
        )

    def read(self) -> DataFrame:
        return self.features.read()


class TopHotels(StreamJob):
    """Scores impressions with a tree ensemble and keeps the top ``k`` per search."""

    def __init__(
        self, workspace: Workspace, ensemble: TreeEnsemble, k: int = DEFAULT_CUTOFF
    ) -> None:
        super().__init__(workspace)
        self.ensemble = ensemble
        self.lists = UpsertTable(
            workspace.table("top_hotels"),
            lambda df: top_k(df, [SEARCH_ID], best_first(), k),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        null_rank = F.lit(None).cast("int").alias("rank")
        return stream_df.select(
            SEARCH_ID, null_rank, ROW_ID, HOTEL_ID, self.ensemble.score().alias("score")
        )

    def store(self, batch_df: DataFrame, batch_tag: str) -> None:
        self.lists.upsert(batch_tag, lambda: batch_df)

    def read(self) -> DataFrame:
        return self.lists.read()
