"""Versioned Parquet tables that persist between job runs.

Each write goes to a new directory and is committed only once its marker file exists. An interrupted write is
therefore never read, the previous version stays readable during a write, and nothing is overwritten or
deleted. Each table supports one writer at a time.

Version numbers are contiguous, so the latest is found by binary search, and tags are looked up in an index.
Neither lookup lists the full version history, regardless of its length.
"""

import hashlib
import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rankloom.session import (
    MAX_WRITERS_SETTING,
    run_concurrently,
    apply_default_setting,
)
from rankloom.sources.files import exists, matching, read_text, write_text
from rankloom.sources.scratch import new_scratch_path

_METADATA_FILE = "_about.json"
_COMMIT_MARKER = "_COMMITTED"
_TAG_INDEX = "_tags"


class MissingTableError(FileNotFoundError):
    """Raised when stored data required by a job does not exist."""


def make_cache_key(*parts) -> str:
    """Return a short hash of the given inputs and settings, for use in a directory name."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:10]


@dataclass(frozen=True)
class TableVersion:
    """A committed write, identified by its 1-based version number and Parquet directory."""

    number: int
    folder: str


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table that resolves to its latest committed version."""

    spark: SparkSession
    path: str

    def version(self, number: int) -> TableVersion | None:
        """Return the version with the given number, or None if it is not committed."""
        markers = matching(self.spark, f"{self._attempts(number)}/*/{_COMMIT_MARKER}")
        return TableVersion(number, markers[0].rpartition("/")[0]) if markers else None

    def last_number(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""

        def has_no_attempts(number: int) -> bool:
            return not exists(self.spark, self._attempts(number))

        upper_bound = 1
        while not has_no_attempts(upper_bound):
            upper_bound *= 2
        last_attempted = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=has_no_attempts
            )
            - 1
        )
        return (
            last_attempted - 1
            if last_attempted and self.version(last_attempted) is None
            else last_attempted
        )

    def has_tag(self, tag: str) -> bool:
        """Return whether a committed version has the given tag."""
        for entry in matching(self.spark, f"{self.path}/{_TAG_INDEX}/{tag}/*"):
            number, attempt_id = entry.rpartition("/")[2].split(".")
            if exists(
                self.spark,
                f"{self._attempts(int(number))}/{attempt_id}/{_COMMIT_MARKER}",
            ):
                return True
        return False

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version(1) is not None

    def latest(self) -> TableVersion:
        """Return the latest committed version."""
        version = self.version(self.last_number())
        if version is None:
            raise MissingTableError(f"no complete table is stored at {self.path}")
        return version

    def write(
        self,
        rows: DataFrame,
        tag: str | None = None,
        partition_by: Sequence[str] = (),
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Commit ``rows`` and JSON-serializable ``notes`` as the next version, and return the stored rows."""
        if tag is not None and not re.fullmatch(r"[A-Za-z0-9_-]+", tag):
            raise ValueError(
                f"a tag holds only letters, digits, '_' and '-', not {tag!r}"
            )
        number = self.last_number() + 1
        attempt_id = uuid.uuid4().hex[:12]
        folder = f"{self._attempts(number)}/{attempt_id}"
        if partition_by:
            apply_default_setting(rows.sparkSession, MAX_WRITERS_SETTING)
        rows.write.partitionBy(*partition_by).parquet(folder)
        partitions = [
            path.rpartition("/")[2] for path in matching(self.spark, f"{folder}/*=*")
        ]
        metadata = {
            "schema": rows.schema.jsonValue(),
            "partitions": partitions,
            "notes": dict(notes or {}),
        }
        write_text(self.spark, f"{folder}/{_METADATA_FILE}", json.dumps(metadata))
        if tag is not None:
            write_text(
                self.spark, f"{self.path}/{_TAG_INDEX}/{tag}/{number}.{attempt_id}", ""
            )
        write_text(self.spark, f"{folder}/{_COMMIT_MARKER}", "")
        return self.read([TableVersion(number, folder)])

    def read(self, versions: Sequence[TableVersion] = ()) -> DataFrame:
        """Read the union of the given versions, or the latest version by default."""
        versions = versions or [self.latest()]
        schema = StructType.fromJson(self._about(versions[-1])["schema"])
        df = self.spark.read.schema(schema).parquet(
            *(version.folder for version in versions)
        )
        return df if df.columns == schema.names else df.select(*schema.names)

    def read_or_build(
        self,
        build: Callable[[], DataFrame],
        source: str = "",
        rebuild: bool = False,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read the table, building it first if it is missing, has a different ``source``, or ``rebuild`` is set."""
        if not rebuild and self.is_from(source):
            return self.read()
        return self.write(build(), partition_by=partition_by, notes={"source": source})

    def is_from(self, source: str) -> bool:
        """Return whether the table exists and its latest version records this ``source`` in its notes."""
        return self.exists() and self.notes().get("source") == source

    def notes(self) -> dict:
        """Return the custom metadata stored with the latest version."""
        return self._about(self.latest())["notes"]

    def lost_partitions(self) -> list[str]:
        """Return the ``column=value`` partitions that were written to the latest version but are now missing."""
        version = self.latest()
        expected = self._about(version)["partitions"]
        existing = {
            path.rpartition("/")[2]
            for path in matching(self.spark, f"{version.folder}/*=*")
        }
        return [partition for partition in expected if partition not in existing]

    def _attempts(self, number: int) -> str:
        """Return the directory containing all write attempts for a version."""
        return f"{self.path}/{number:09d}"

    def _about(self, version: TableVersion) -> dict:
        return json.loads(read_text(self.spark, f"{version.folder}/{_METADATA_FILE}"))


@dataclass(frozen=True)
class Workspace:
    """The root directory for a job's tables, models and reports."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "Workspace":
        """Create an empty workspace in the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, purpose))

    def folder(self, name: str) -> str:
        """Return the path of a subdirectory."""
        return f"{self.root.rstrip('/')}/{name}"

    def within(self, name: str) -> "Workspace":
        """Return a workspace rooted at a subdirectory."""
        return Workspace(self.spark, self.folder(name))

    def table(self, name: str) -> VersionedTable:
        """Return a handle to the named table, which may not exist yet."""
        return VersionedTable(self.spark, self.folder(name))

    def store(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write the named tables concurrently and return the stored DataFrames by name."""
        write_tasks = (
            partial(self.table(name).write, df) for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *write_tasks)))
