"""Removing repeated passages by overlapping windows of lines, with built-in functions only.

Every window of consecutive lines is hashed, and one aggregate finds where each hash occurs first. Any other
window of a document is then a later occurrence. So occurrences are never joined to their hash, and a window that
a third of the corpus holds is reduced to one row in each task before anything is shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.llm.texts import (
    DOC_ID,
    TEXT,
    columns_with_overrides,
    make_unique_column_name,
)

WINDOW_LINES = 3


def _index_range(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def _window_text(lines: Column, start: Column, width: int) -> Column:
    return F.array_join(F.slice(lines, start + 1, width), "\n")


def _window_starts(lines: Column, width: int) -> Column:
    filled = F.filter(
        _index_range(F.size(lines)),
        lambda line: F.btrim(lines[line], F.lit(" \t\r")) != "",
    )
    reaching = F.flatten(
        F.transform(filled, lambda line: F.sequence(line - width + 1, line))
    )
    return F.array_intersect(_index_range(F.size(lines) - width + 1), reaching)


def _document_key() -> Column:
    """What tells documents apart and orders them: by id, those without one last, then by a hash of the text."""
    doc_id = F.col(DOC_ID)
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        F.coalesce(doc_id, F.lit(0)).alias("id"),
        F.xxhash64(TEXT).alias("content"),
    )


def _find_first_occurrences(docs: DataFrame, width: int) -> DataFrame:
    """Per ``document``, the ``starts`` of the windows that occur nowhere earlier."""
    lines = F.col("lines")
    split = docs.select(
        _document_key().alias("document"), F.split(TEXT, "\n").alias("lines")
    )
    windows = F.transform(
        _window_starts(lines, width),
        lambda start: F.struct(
            start.alias("start"),
            F.unhex(F.md5(_window_text(lines, start, width))).alias("hash"),
        ),
    )
    return (
        split.select("document", F.inline(windows))
        .groupBy("hash")
        .agg(F.min(F.struct("document", "start")).alias("first"))
        .groupBy("first.document")
        .agg(F.collect_list("first.start").alias("starts"))
    )


def mark_repeated_lines(
    docs: DataFrame, output: str = "dedup", window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Add the struct ``output``: the remaining ``text``, ``n_lines`` and ``removed_lines``, numbered from 0.

    Lines end at line feeds and are compared exactly. A window's first occurrence, by ``doc_id`` and then by line,
    stays; every line that a later occurrence covers goes, also within one document.

    Null and empty texts, texts shorter than a window and wholly blank windows stay as they are; null has no lines.
    Rows equal in id and text count as one document and all get its result. Other ties in the id are broken by a
    hash of the text, and rows without an id come last. A column named ``output`` is replaced.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    document, starts, lines, removed = (
        make_unique_column_name(docs, name)
        for name in ("document", "starts", "lines", "removed")
    )
    firsts = _find_first_occurrences(docs, window_lines).toDF(document, starts)
    line_list = F.col(lines)
    removed_list = F.col(removed)

    later = F.array_except(
        _window_starts(line_list, window_lines), F.coalesce(starts, F.array())
    )
    covered = F.flatten(
        F.transform(later, lambda start: F.sequence(start, start + window_lines - 1))
    )
    kept = F.transform(
        F.array_except(_index_range(F.size(line_list)), removed_list),
        lambda line: line_list[line],
    )
    result = F.struct(
        F.when(F.size(removed_list) > 0, F.array_join(kept, "\n"))
        .otherwise(F.col(TEXT))
        .alias(TEXT),
        F.coalesce(F.array_size(line_list), F.lit(0)).cast("long").alias("n_lines"),
        removed_list.alias("removed_lines"),
    )
    return (
        docs.join(firsts, _document_key() == F.col(document), "left")
        .withColumn(lines, F.split(TEXT, "\n"))
        .withColumn(removed, F.array_distinct(covered))
        # A filter cannot move below a generator. There it would split the text again for every line.
        .select(
            *columns_with_overrides(docs.drop(output)),
            F.explode(F.array(result)).alias(output)
        )
    )


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """The same rows and columns, with the lines that ``mark_repeated_lines`` finds taken out of ``text``."""
    output = make_unique_column_name(docs, "dedup")
    return mark_repeated_lines(docs, output, window_lines).select(
        columns_with_overrides(docs, text=F.col(output)[TEXT])
    )
