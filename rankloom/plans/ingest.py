"""Ingestion of raw CSV lines into typed and labelled logs that later runs can reuse."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.operators.shaping import union_logs, with_label
from rankloom.schema import COMPETITOR_COLUMNS, LOG_COLUMNS, TEST, TRAIN
from rankloom.session import run_concurrently
from rankloom.sources.csv_lines import (
    ABSENT_COLUMNS,
    BAD_HEADER,
    accepted_rows,
    validate_lines,
    validate_lines_by_header,
    read_lines,
    rejected_lines,
)
from rankloom.sources.store import Workspace
from rankloom.sources.tables import fingerprint_files

logger = logging.getLogger(__name__)

# Maximum number of rejected files to log. The quarantine table records all of them.
_MAX_LOGGED_REJECTIONS = 20

# Partition column that splits validated lines into the typed log and its quarantine.
VALIDATION_STATUS = "verdict"
_ACCEPTED = "accepted"
_QUARANTINED = "quarantined"


@dataclass(frozen=True)
class Source:
    """A lazily read input. ``name`` is its cache key: stored results are reused only for the same name.

    If ``whole_files`` is set, lines are parsed using each file's header. Otherwise they come from a table of raw
    lines, which may contain duplicates and whose fields are in schema order.
    """

    name: str
    read: Callable[[], DataFrame]
    whole_files: bool = False


def csv_source(spark: SparkSession, path: str) -> Source:
    """Create a source of CSV lines whose name changes when a file is added, removed or modified."""
    return Source(
        fingerprint_files(spark, path),
        lambda: read_lines(spark, path),
        whole_files=True,
    )


class RejectedFilesError(ValueError):
    """Raised when a log has no rows because its files have invalid headers."""


@dataclass(frozen=True)
class IngestedLog:
    """The persisted output of ``with_validation_status``."""

    lines: DataFrame

    def rows(self, count_absent: bool = False) -> DataFrame:
        """Return the typed log. For whole-file sources, ``count_absent`` includes each file's ``absent_columns``."""
        accepted_df = accepted_rows(self._part(_ACCEPTED))
        return accepted_df if count_absent else accepted_df.drop(ABSENT_COLUMNS)

    def refused_files(self) -> DataFrame:
        """Return the ``file_name`` and offending columns (``names_at_fault``) of each file with an invalid header."""
        bad_headers_df = self.quarantine().filter(F.col("reason") == BAD_HEADER)
        return bad_headers_df.selectExpr("file_name", "column_name AS names_at_fault")

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their rejection reasons."""
        return rejected_lines(self._part(_QUARANTINED))

    def _part(self, status: str) -> DataFrame:
        return self.lines.filter(F.col(VALIDATION_STATUS) == status).drop(
            VALIDATION_STATUS
        )


def with_validation_status(validated_df: DataFrame) -> DataFrame:
    """Add the status partition column, so one parse and one commit produce both the typed log and the quarantine.

    ``raw_line`` is retained only for rejected lines.
    """
    is_rejected = F.col("reason").isNotNull()
    status = F.when(is_rejected, _QUARANTINED).otherwise(_ACCEPTED)
    return validated_df.withColumns(
        {"raw_line": F.when(is_rejected, F.col("raw_line")), VALIDATION_STATUS: status}
    )


def ingest_log(
    lines: Source, log_name: str, workspace: Workspace, rebuild: bool = False
) -> IngestedLog:
    """Parse, validate and persist the 'train' or 'test' log, unless it already exists in the workspace.

    Malformed lines and files with invalid headers are quarantined without failing the job. Rejected files are logged.
    """

    def parse() -> DataFrame:
        if lines.whole_files:
            return with_validation_status(
                validate_lines_by_header(
                    lines.read(), LOG_COLUMNS[log_name], COMPETITOR_COLUMNS
                )
            )
        return with_validation_status(
            validate_lines(lines.read(), LOG_COLUMNS[log_name])
        )

    ingested_log = IngestedLog(
        workspace.table(f"{log_name}_log").read_or_build(
            parse, lines.name, rebuild, [VALIDATION_STATUS]
        )
    )
    for file_name, invalid_columns in (
        ingested_log.refused_files().take(_MAX_LOGGED_REJECTIONS)
        if lines.whole_files
        else ()
    ):
        logger.warning(
            "refused %s: these names are repeated, unknown or missing in its header: %s",
            file_name,
            invalid_columns,
        )
    return ingested_log


def require_valid_rows(ingested_log: IngestedLog) -> DataFrame:
    """Return the typed log, or raise ``RejectedFilesError`` if it is empty and any file was rejected."""
    if ingested_log.rows().isEmpty() and (
        rejected_file := ingested_log.refused_files().first()
    ):
        file_name, invalid_columns = rejected_file
        raise RejectedFilesError(
            f"no usable file; the header of {file_name} is wrong in: {invalid_columns}"
        )
    return ingested_log.rows()


def load_csv_logs(
    train_path: str, test_path: str, workspace: Workspace, rebuild: bool = False
) -> DataFrame:
    """Ingest both logs from CSV files with headers and return their union with ``log_name`` and ``absent_columns``."""

    def load(path: str, log_name: str) -> DataFrame:
        return ingest_log(
            csv_source(workspace.spark, path), log_name, workspace, rebuild
        ).rows(count_absent=True)

    return union_logs(
        *run_concurrently(
            workspace.spark,
            lambda: load(train_path, TRAIN),
            lambda: load(test_path, TEST),
        )
    )


def labelled_log(
    source: Source, workspace: Workspace, rebuild: bool = False
) -> DataFrame:
    """Add relevance labels and persist the labelled log, unless it already exists in the workspace."""
    return workspace.table("labelled_log").read_or_build(
        lambda: with_label(source.read()), source.name, rebuild
    )


def ingest_labelled_log(
    lines: Source, workspace: Workspace, rebuild: bool = False
) -> DataFrame:
    """Run ``ingest_log`` and then ``labelled_log``. Rebuilding the typed log also rebuilds the labelled log."""
    ingested_log = ingest_log(lines, TRAIN, workspace, rebuild)
    return labelled_log(
        Source(
            workspace.table("train_log").latest().folder,
            lambda: require_valid_rows(ingested_log),
        ),
        workspace,
    )
