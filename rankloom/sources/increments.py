"""Incrementally updated tables. Writes are idempotent: a batch ID that was already applied is skipped."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rankloom.sources.store import VersionedTable, TableVersion


@dataclass(frozen=True)
class UpsertTable:
    """A keyed table in which ``merge`` combines rows that share a key.

    ``merge`` must preserve the schema and be associative and commutative, as sums, minima and top-k lists
    are. This lets an upsert avoid a full rewrite: version n stores the last 2^j batches merged, where 2^j is
    the largest power of two that divides n, and a read merges the few versions that together cover all
    batches. After n batches, each row has been rewritten at most log2(n) + 1 times, and a read opens at most
    that many directories.
    """

    stored: VersionedTable
    merge: Callable[[DataFrame], DataFrame]

    def upsert(self, batch_id: str, build_batch: Callable[[], DataFrame]) -> None:
        """Upsert the rows returned by ``build_batch``, unless ``batch_id`` has already been applied."""
        if self.stored.has_tag(batch_id):
            return
        last_version = self.stored.last_number()
        versions_to_compact = self._covering(
            after=last_version & (last_version + 1), up_to=last_version
        )
        changes_df = (
            build_batch().unionByName(self.stored.read(versions_to_compact))
            if versions_to_compact
            else build_batch()
        )
        self.stored.write(self.merge(changes_df), batch_id)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current rows. ``key_filter`` runs before the merge, so only the selected keys are shuffled."""
        versions = self._covering(after=0, up_to=self.stored.last_number())
        df = self.stored.read(versions)
        df = key_filter(df) if key_filter else df
        return self.merge(df) if len(versions) > 1 else df

    def _covering(self, after: int, up_to: int) -> list[TableVersion]:
        """Return the versions that together contain each batch in the range ``(after, up_to]`` exactly once."""
        versions = []
        while up_to > after:
            versions.append(self.stored.version(up_to))
            up_to &= up_to - 1
        return versions


def create_append_table(table: VersionedTable) -> UpsertTable:
    """Create an append-only table. Merging keeps every row and only compacts small files."""
    return UpsertTable(table, lambda df: df)
