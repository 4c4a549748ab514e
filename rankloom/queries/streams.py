"""Streaming jobs that run over the tables in a data directory until all available input is processed.

Pass the ``workspace`` of a previous run to process only the files added since that run.
"""

from pyspark.sql import DataFrame, SparkSession

from rankloom.operators.shaping import union_logs
from rankloom.queries.scoring import stored_trees
from rankloom.sources.store import Workspace
from rankloom.sources.tables import read_table, stream_table
from rankloom.streaming.ingest import FirstImpressions, LineIngest
from rankloom.streaming.monitors import (
    DailyNdcgMonitor,
    HotelRateMonitor,
    MonthlySearchMonitor,
    PositionBiasMonitor,
)
from rankloom.streaming.serving import ScoringFeatures, TopHotels


def _get_or_create_workspace(
    spark: SparkSession, workspace: Workspace | None
) -> Workspace:
    return workspace or Workspace.fresh(spark, "stream")


def stream_ingest_log_lines(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Parse incoming CSV lines into a typed, labelled log and quarantine the invalid lines."""
    return LineIngest(_get_or_create_workspace(spark, workspace)).catch_up(
        stream_table(spark, data_dir, "train_lines")
    )


def stream_first_impressions(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Deduplicate the stream to one impression per search and hotel, with the number of copies received."""
    return FirstImpressions(_get_or_create_workspace(spark, workspace)).catch_up(
        stream_table(spark, data_dir, "train_log")
    )


def stream_hotel_rates(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Incrementally update click and booking rates per hotel as labelled impressions arrive."""
    return HotelRateMonitor(_get_or_create_workspace(spark, workspace)).catch_up(
        stream_table(spark, data_dir, "train_log")
    )


def stream_position_bias(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Incrementally update click and booking rates per display position as labelled impressions arrive."""
    return PositionBiasMonitor(_get_or_create_workspace(spark, workspace)).catch_up(
        stream_table(spark, data_dir, "train_log")
    )


def stream_monthly_searches(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Count distinct searches per month over both log streams, even if a search spans micro-batches."""
    logs = union_logs(
        stream_table(spark, data_dir, "train_log"),
        stream_table(spark, data_dir, "test_log"),
    )
    return MonthlySearchMonitor(_get_or_create_workspace(spark, workspace)).catch_up(
        logs
    )


def stream_daily_ndcg(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Compute the daily mean NDCG@5 of the displayed order, updating past days when late rows arrive."""
    return DailyNdcgMonitor(_get_or_create_workspace(spark, workspace)).catch_up(
        stream_table(spark, data_dir, "train_log")
    )


def stream_scoring_features(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Enrich incoming unlabelled impressions with statistics fitted once on the labelled log."""
    job = ScoringFeatures(
        _get_or_create_workspace(spark, workspace),
        read_table(spark, data_dir, "train_log"),
    )
    return job.catch_up(stream_table(spark, data_dir, "test_log"))


def stream_top_hotels(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Maintain the top five rows per search, scored by the stored ensemble. Late rows can change the ranking."""
    job = TopHotels(
        _get_or_create_workspace(spark, workspace), stored_trees(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "test_log"))
