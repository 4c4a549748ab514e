"""CSV log ingestion: read text files with line numbers, then validate and parse each line.

Spark's CSV reader trims, coerces and pads input that should be rejected, and cannot report which column
was invalid. Lines are therefore split and validated with built-in string functions instead.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.functions.sql_text import quoted
from rankloom.operators.joins import Lookup, left_join_lookup
from rankloom.operators.ordering import with_running_totals
from rankloom.schema import HOTEL_ID, ROW_ID, SEARCH_ID
from rankloom.session import HUGE_METHOD_LIMIT_SETTING, apply_default_setting
from rankloom.sources.scratch import checkpoint_rows
from rankloom.sources.tables import create_small_df

# Field values that are parsed as null.
_NULL_VALUES = ("", "NULL", "NaN")

# Regex that a field of each type must match. A cast then validates the numeric range or calendar date.
_INTEGER_PATTERN = r"-?[0-9]++"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[-+]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} " + _TIME_PATTERN,
}

# Files parsed by header may come from any writer, so allow fractional seconds.
_HEADER_MODE_TYPE_PATTERNS = _TYPE_PATTERNS | {
    "timestamp_ntz": _TYPE_PATTERNS["timestamp_ntz"] + r"(?:\.[0-9]{1,6})?"
}

# Fast path: stricter patterns that always cast successfully. Most lines match them and skip per-field validation.
_PLAIN_SHAPES = {
    "int": r"-?[0-9]{1,9}+",
    "bigint": r"-?[0-9]{1,18}+",
    "double": r"-?[0-9]{1,18}+(?:\.[0-9]*+)?+",
    "timestamp_ntz": r"2[0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8]) "
    + _TIME_PATTERN,
}

# Matches a field and its trailing comma. Quotes are literal unless they enclose the whole field.
_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)"|([^,]*+)),'

_LINE_COLUMNS = ("line_id", "file_name", "raw_line")
_FILE_SPLIT_COLUMNS = ("file_path", "file_block_start")
_STRIP_CR_SQL = (
    r"IF(endswith(raw_line, '\r'), left(raw_line, length(raw_line) - 1), raw_line)"
)

BAD_HEADER = "bad_header"
ABSENT_COLUMNS = "absent_columns"


def _scan_with_stable_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines with file and split metadata, assigning the same splits to the same tasks on every evaluation.

    Spark derives split sizes from the config of the session that opened the files and its current core count.
    The files are therefore read in a private copy of the session, with that count pinned and an isolated config.
    """
    reader_session = spark.newSession()
    settings = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    } | spark.conf.getAll
    for name, value in settings.items() - reader_session.conf.getAll.items():
        if reader_session.conf.isModifiable(name) or not name.startswith("spark."):
            reader_session.conf.set(name, value)
    lines = reader_session.read.text(path, lineSep="\n").select(
        F.col("value").alias("raw_line"),
        *(f"_metadata.{name}" for name in (*_FILE_SPLIT_COLUMNS, "file_name")),
    )
    # A union uses the session of its left side, so this binds the result to the caller's session.
    return create_small_df(spark, [], lines.schema.toDDL()).union(lines)


def read_lines(spark: SparkSession, path: str, skip: str | None = None) -> DataFrame:
    """Read text files as (line_id, file_path, file_name, raw_line, opens_file), dropping lines equal to ``skip``.

    ``line_id`` starts at 1 and follows file name order, so it is deterministic across reads. Lines are never
    shuffled or persisted: an initial scan counts the lines per file split, and in later scans each task numbers
    its lines locally and adds the split's offset. The files must not change while the result is in use.
    """
    lines = _scan_with_stable_splits(spark, path)
    if skip is not None:
        lines = lines.filter(F.col("raw_line") != skip)
    lines = lines.withColumn("arrival", F.monotonically_increasing_id())
    splits_df = checkpoint_rows(
        lines.groupBy(*_FILE_SPLIT_COLUMNS).agg(
            F.count("*").alias("size"), F.min("arrival").alias("first")
        )
    )
    offsets_df = with_running_totals(
        splits_df, [], _FILE_SPLIT_COLUMNS, {"lines": F.col("size")}
    ).selectExpr(
        *_FILE_SPLIT_COLUMNS,
        "lines_before - first AS shift",
        "min(lines_before) OVER (PARTITION BY file_path) AS before_file",
    )
    return left_join_lookup(
        lines, offsets_df, _FILE_SPLIT_COLUMNS, "arrival"
    ).selectExpr(
        "arrival + shift + 1 AS line_id",
        "file_path",
        "file_name",
        "raw_line",
        "arrival + shift = before_file AS opens_file",
    )


def _fields(text: Column) -> Column:
    """Split a line into unquoted fields plus a trailing empty element. Assumes the line contains no line feed."""
    comma_terminated = F.concat(text, F.lit(","))
    newline_delimited = F.regexp_replace(comma_terminated, _FIELD_PATTERN, "$1$2\n")
    return F.when(text.contains('"'), F.split(newline_delimited, "\n")).otherwise(
        F.split(comma_terminated, ",")
    )


def _first_invalid_column_sql(
    columns: Mapping[str, str], type_patterns: Mapping[str, str]
) -> str:
    """Build SQL over ``text`` and ``fields`` that names the first column with a non-null value invalid for its type."""
    checks = []
    for sql_type, pattern in type_patterns.items():
        cast_sql = f"try_cast(field AS {sql_type})"
        in_range_sql = (
            f"abs({cast_sql}) < double('Infinity')"
            if sql_type == "double"
            else f"{cast_sql} IS NOT NULL"
        )
        checks.append(
            rf"WHEN '{sql_type}' THEN field RLIKE r'\A{pattern}\z' AND {in_range_sql}"
        )
    schema_sql = ", ".join(
        f"('{name}' AS name, '{sql_type}' AS type)"
        for name, sql_type in columns.items()
    )
    is_valid_sql = f"field IN {_NULL_VALUES} OR CASE wanted.type {' '.join(checks)} END"
    invalid_columns_sql = f"array_compact(zip_with(fields, array({schema_sql}), (field, wanted) -> IF({is_valid_sql}, NULL, wanted.name)))"
    fast_path_pattern = ",".join(
        f"(?:{'|'.join([_PLAIN_SHAPES[sql_type], *_NULL_VALUES])})"
        for sql_type in columns.values()
    )
    return rf"IF(text RLIKE r'\A{fast_path_pattern}\z', NULL, get({invalid_columns_sql}, 0))"


def validate_lines(
    lines: DataFrame,
    columns: Mapping[str, str],
    keys: Sequence[str] = (SEARCH_ID, HOTEL_ID),
    may_repeat: bool = True,
) -> DataFrame:
    """Parse and validate each data line of a CSV log against ``columns``, a mapping of names to SQL types.

    Duplicate, empty and header lines are dropped. The result has ``line_id``, ``file_name``, ``raw_line``, the
    typed values, ``reason`` and ``column_name``. ``reason`` is null for a valid line, and otherwise the first
    that applies of 'field_count', 'bad_value' and 'missing_key'; ``column_name`` is the leftmost invalid column.
    Deduplication requires a shuffle and runs only if ``may_repeat`` is true.
    """
    text = F.expr(_STRIP_CR_SQL)
    data_df = lines.select(*_LINE_COLUMNS).filter(~text.isin("", ",".join(columns)))
    data_df = data_df.distinct() if may_repeat else data_df
    fields_df = data_df.withColumn("text", text).withColumn(
        "fields", _fields(F.col("text"))
    )
    return _cast_and_validate_fields(
        fields_df.withColumn("complete", F.size("fields") == len(columns) + 1),
        columns,
        keys,
        _TYPE_PATTERNS,
    )


def _parse_file_headers(
    lines: DataFrame, column_names: Sequence[str], optional: Collection[str]
) -> DataFrame:
    """Parse the ``header`` of each ``file_path`` into column indexes (``places``) and header errors (``faults``)."""
    headers_df = lines.filter("opens_file")
    fields = _fields(F.regexp_replace(F.expr(_STRIP_CR_SQL), "^\ufeff", ""))
    actual_names = F.col("given")
    expected_names = F.lit(list(column_names))
    duplicate_names = F.filter(
        actual_names, lambda name, index: F.array_position(actual_names, name) <= index
    )
    missing_names = F.array_except(
        F.lit([name for name in column_names if name not in (ROW_ID, *optional)]),
        actual_names,
    )
    invalid_names = F.array_distinct(
        F.concat(
            duplicate_names, F.array_except(actual_names, expected_names), missing_names
        )
    )
    return headers_df.withColumn(
        "given", F.slice(fields, 1, F.size(fields) - 1)
    ).select(
        "file_path",
        F.array_join(actual_names, ",").alias("header"),
        F.size(actual_names).alias("width"),
        F.transform(
            expected_names,
            lambda name: F.array_position(actual_names, name).cast("int") - 1,
        ).alias("places"),
        F.when(F.size(invalid_names) > 0, F.array_join(invalid_names, ",")).alias(
            "faults"
        ),
        F.size(
            F.array_remove(F.array_except(expected_names, actual_names), ROW_ID)
        ).alias(ABSENT_COLUMNS),
    )


def validate_lines_by_header(
    lines: DataFrame,
    columns: Mapping[str, str],
    optional: Collection[str] = (),
    keys: Sequence[str] = (SEARCH_ID, HOTEL_ID),
) -> DataFrame:
    """Validate ``read_lines`` output like ``validate_lines``, matching columns by each file's header in any order.

    Missing ``optional`` columns are null and are counted in ``absent_columns``. If a file has a ``row_id``
    column, it replaces ``line_id``. A file whose header has a duplicate, unknown or missing required column
    is rejected entirely: only its header line is returned, with the reason 'bad_header' and all offending
    names in ``column_name``.
    """
    columns = {ROW_ID: "bigint", **columns}
    header_lookup = Lookup.of(
        _parse_file_headers(lines, list(columns), optional),
        ["file_path"],
        4 * len(columns),
    )
    text = F.expr(_STRIP_CR_SQL)
    is_header = F.col("opens_file")
    is_data = ~is_header & (text != "") & (text != F.col("header"))
    ordered_fields_sql = ", ".join(
        f"coalesce(get(given, places[{index}]), '')" for index in range(len(columns))
    )
    fields_df = (
        header_lookup.join(lines, "inner", "line_id")
        .filter(F.when(F.col("faults").isNull(), is_data).otherwise(is_header))
        .withColumn("given", _fields(text))
        .withColumn("complete", F.size("given") == F.col("width") + 1)
        .selectExpr(
            *_LINE_COLUMNS,
            "faults",
            ABSENT_COLUMNS,
            "complete",
            f"array({ordered_fields_sql}) AS fields",
        )
        .withColumn("text", F.array_join("fields", ","))
    )
    return _cast_and_validate_fields(
        fields_df, columns, keys, _HEADER_MODE_TYPE_PATTERNS
    ).selectExpr(
        f"IF(reason IS NULL, coalesce({ROW_ID}, line_id), line_id) AS line_id",
        *map(quoted, [*_LINE_COLUMNS[1:], *list(columns)[1:], ABSENT_COLUMNS]),
        f"IF(faults IS NULL, reason, '{BAD_HEADER}') AS reason",
        "coalesce(faults, column_name) AS column_name",
    )


def _cast_and_validate_fields(
    fields_df: DataFrame,
    columns: Mapping[str, str],
    keys: Sequence[str],
    type_patterns: Mapping[str, str],
) -> DataFrame:
    """Replace ``fields``, ``text`` and ``complete`` with typed columns plus ``reason`` and ``column_name``."""
    apply_default_setting(fields_df.sparkSession, HUGE_METHOD_LIMIT_SETTING)
    cast_exprs = [
        f"try_cast(IF(get(fields, {index}) IN {_NULL_VALUES}, NULL, get(fields, {index})) AS {sql_type}) AS {quoted(name)}"
        for index, (name, sql_type) in enumerate(columns.items())
    ]
    typed_df = fields_df.selectExpr(
        "* EXCEPT (text, fields)",
        *cast_exprs,
        f"{_first_invalid_column_sql(columns, type_patterns)} AS misfit",
    )

    first_null_key = F.coalesce(
        *(F.when(F.col(name).isNull(), name) for name in columns if name in keys)
    )
    reason = (
        F.when(~F.col("complete"), "field_count")
        .when(F.col("misfit").isNotNull(), "bad_value")
        .when(first_null_key.isNotNull(), "missing_key")
    )
    invalid_column = F.when(F.col("complete"), F.coalesce("misfit", first_null_key))
    return typed_df.withColumns({"reason": reason, "column_name": invalid_column}).drop(
        "misfit", "complete"
    )


def accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid lines from ``validate_lines`` as a typed log, with ``line_id`` renamed to ``row_id``."""
    typed_columns_sql = f"* EXCEPT ({', '.join(_LINE_COLUMNS)}, reason, column_name)"
    return validated_df.filter("reason IS NULL").selectExpr(
        f"line_id AS {ROW_ID}", typed_columns_sql
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines from ``validate_lines`` with their full raw text and rejection reason."""
    return validated_df.filter("reason IS NOT NULL").select(
        *_LINE_COLUMNS, "reason", "column_name"
    )
