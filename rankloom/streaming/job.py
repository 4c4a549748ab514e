"""Base classes for streaming jobs.

Rows may arrive months late, so no job sets a watermark. State that grows with the data is kept in stored
tables, where each micro-batch is written under its own tag. This makes writes idempotent: a batch replayed
after a restart is recognized by its tag and not applied twice.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankloom.operators.joins import Lookup
from rankloom.operators.shaping import sum_by
from rankloom.schema import SEARCH_ID
from rankloom.sources.increments import UpsertTable
from rankloom.sources.scratch import checkpoint_rows
from rankloom.sources.store import Workspace


class StreamJob(ABC):
    """Updates tables in a workspace. The workspace also holds the stream's checkpoint and must not be shared."""

    output_mode = "append"

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run on the streaming DataFrame, before ``foreachBatch``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_tag: str) -> None:
        """Write one transformed micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result for all rows processed so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the last checkpoint. Trigger at ``interval`` (e.g. '1 minute'), or else run until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.foreachBatch(
                lambda batch_df, batch_id: self.store(batch_df, f"batch-{batch_id}")
            )
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.workspace.folder("offsets"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available rows and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()


class IncrementalSearchReport(StreamJob):
    """A report that sums over searches and is updated when a late row changes a search's contribution.

    A few state rows per search are stored in ``evidence``. For each search in a batch, the report retracts the
    old state's contribution and adds the new state's, so other searches are never re-aggregated.
    """

    report_keys: Sequence[str]

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.evidence = UpsertTable(workspace.table("searches"), self.condense)
        self.report = UpsertTable(
            workspace.table("report"), lambda df: sum_by(df, self.report_keys)
        )

    @abstractmethod
    def condense(self, state_df: DataFrame) -> DataFrame:
        """Compact each search's state to the bounded set of rows that can still affect the report."""

    @abstractmethod
    def tally(self, state_df: DataFrame) -> DataFrame:
        """Aggregate compacted state into its contribution to the report: ``report_keys`` and exact sums."""

    def store(self, batch_df: DataFrame, batch_tag: str) -> None:
        incoming_df = checkpoint_rows(self.condense(batch_df))
        # Write the report first, so that a retry always computes its delta from state that excludes this batch.
        self.report.upsert(batch_tag, lambda: self._revision(incoming_df))
        self.evidence.upsert(batch_tag, lambda: incoming_df)

    def _revision(self, incoming_df: DataFrame) -> DataFrame:
        if not self.evidence.stored.exists():
            return self.tally(incoming_df)
        affected_ids = Lookup.of(incoming_df.select(SEARCH_ID).distinct(), [SEARCH_ID])
        # The range filter lets Parquet skip files that only contain searches older than any in this batch.
        in_range = F.col(SEARCH_ID).between(
            *affected_ids.table.agg(F.min(SEARCH_ID), F.max(SEARCH_ID)).first()
        )
        old_state_df = checkpoint_rows(
            self.evidence.read(
                lambda df: affected_ids.join(df.filter(in_range), "left_semi")
            )
        )
        added_df = self.tally(self.condense(old_state_df.unionByName(incoming_df)))
        retracted_df = self.tally(old_state_df)
        negated_columns = {
            name: -F.col(name)
            for name in retracted_df.columns
            if name not in self.report_keys
        }
        return added_df.unionByName(retracted_df.withColumns(negated_columns))
