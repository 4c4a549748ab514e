"""Streaming ingestion and deduplication of CSV lines and impressions that may be delivered more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.operators.shaping import first_row_per_key, with_label
from rankloom.plans.ingest import IngestedLog, with_validation_status
from rankloom.schema import HOTEL_ID, PRICE, ROW_ID, SEARCH_ID, TIME, TRAIN_COLUMNS
from rankloom.sources.csv_lines import validate_lines
from rankloom.sources.increments import UpsertTable, create_append_table
from rankloom.sources.scratch import checkpoint_rows
from rankloom.sources.store import Workspace
from rankloom.streaming.job import StreamJob


class LineIngest(StreamJob):
    """Parses labelled CSV lines, deduplicated by ``line_id``, into a labelled log and a quarantine table."""

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.lines = create_append_table(workspace.table("checked_lines"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("line_id", "file_name", "raw_line")

    def store(self, batch_df: DataFrame, batch_tag: str) -> None:
        def parse_new_lines() -> DataFrame:
            return with_label(
                with_validation_status(
                    validate_lines(
                        self._unseen(batch_df), TRAIN_COLUMNS, may_repeat=False
                    )
                )
            )

        self.lines.upsert(batch_tag, parse_new_lines)

    def read(self) -> DataFrame:
        return IngestedLog(self.lines.read()).rows()

    def quarantine(self) -> DataFrame:
        """Return the lines rejected so far, with their rejection reasons."""
        return IngestedLog(self.lines.read()).quarantine()

    def _unseen(self, batch_df: DataFrame) -> DataFrame:
        """Return distinct lines not yet stored. IDs mostly increase, so a range filter skips most stored files."""
        if not self.lines.stored.exists():
            return batch_df.distinct()
        lines_df = checkpoint_rows(batch_df.distinct())
        in_range = F.col("line_id").between(
            *lines_df.agg(F.min("line_id"), F.max("line_id")).first()
        )
        return lines_df.join(self.lines.read().filter(in_range), "line_id", "left_anti")


class FirstImpressions(StreamJob):
    """Deduplicates impressions by search and hotel, keeping the first and counting occurrences in ``copies``."""

    KEPT = (TIME, "position", PRICE, "click_bool", "booking_bool")

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.impressions = UpsertTable(
            workspace.table("first_impressions"), self._keep_first
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(
            SEARCH_ID, HOTEL_ID, ROW_ID, *self.KEPT, "1L AS copies"
        )

    def store(self, batch_df: DataFrame, batch_tag: str) -> None:
        self.impressions.upsert(batch_tag, lambda: batch_df)

    def read(self) -> DataFrame:
        return self.impressions.read()

    def _keep_first(self, df: DataFrame) -> DataFrame:
        return first_row_per_key(
            df, [SEARCH_ID, HOTEL_ID], self.KEPT, F.sum("copies").alias("copies")
        )
