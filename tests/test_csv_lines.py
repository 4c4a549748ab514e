"""Tests for CSV line parsing, type casting and line numbering. All malformed input is synthetic."""

import re
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse
from itertools import product

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rankloom.sources import csv_lines
from rankloom.sources.csv_lines import (
    accepted_rows,
    validate_lines,
    validate_lines_by_header,
    read_lines,
    rejected_lines,
)
from rankloom.sources.scratch import get_checkpoint_root
from rankloom.sources.tables import create_small_df
from tests.builders import collect_sorted_rows

COLUMNS = {
    "srch_id": "bigint",
    "date_time": "timestamp_ntz",
    "prop_id": "bigint",
    "stars": "int",
    "price": "double",
}

ACCEPTED_LINES = {
    "1,2024-02-29 23:59:59,2,3,4.5": (1, datetime(2024, 2, 29, 23, 59, 59), 2, 3, 4.5),
    '"1","2024-03-10 02:30:00","2","-0","1e2"\r': (
        1,
        datetime(2024, 3, 10, 2, 30),
        2,
        0,
        100.0,
    ),
    "-9223372036854775808,NULL,007,NaN,": (-(2**63), None, 7, None, None),
    '1,"",2,"NULL","NaN"': (1, None, 2, None, None),
    "1,,2,2147483647,-.5E-1\r": (1, None, 2, 2**31 - 1, -0.05),
    "1,,2,,5.": (1, None, 2, None, 5.0),
}

REJECTED_LINES = {
    "1,,2,3": ("field_count", None),
    "1,,2,3,4,": ("field_count", None),
    " ": ("field_count", None),
    '1,,2,3,"4,5': ("field_count", None),
    '1,,2,3,x"4,5"': ("field_count", None),
    "two,," + '"",' * 50_000: ("field_count", None),
    '1,,2,3,"1,249.50"': ("bad_value", "price"),
    '1,,2,3,"4"5': ("bad_value", "price"),
    '1,,2,3,"' + '9""' * 50_000 + '"': ("bad_value", "price"),
    "1,,2,3," + "9" * 100_000 + "x": ("bad_value", "price"),
    "1,2024-01-10 10:00:00,2,3," + "9" * 400: ("bad_value", "price"),
    "1,2024-01-29 10:00:00,2,3,-" + "9" * 400 + ".5": ("bad_value", "price"),
    "1,,2,3,1e999": ("bad_value", "price"),
    "1,,2,3,Infinity": ("bad_value", "price"),
    "1,,2,3,4d": ("bad_value", "price"),
    "1,,2,3,0x10": ("bad_value", "price"),
    "1,,2,3,84 €": ("bad_value", "price"),
    "1,,2,3,4\r\r": ("bad_value", "price"),
    "1,,2,2147483648,4": ("bad_value", "stars"),
    "1,,2,3.0,4": ("bad_value", "stars"),
    "1,,2,+3,4": ("bad_value", "stars"),
    "1,,2, 3,4": ("bad_value", "stars"),
    "1,,2,null,nan": ("bad_value", "stars"),
    "1,,2,٣,4": ("bad_value", "stars"),
    "9223372036854775808,,2,3,x": ("bad_value", "srch_id"),
    "1,2023-02-29 10:00:00,2,3,4": ("bad_value", "date_time"),
    "1,2024-01-01 24:00:00,2,3,4": ("bad_value", "date_time"),
    "1,2024-01-01T10:00:00,2,3,4": ("bad_value", "date_time"),
    "1,2024-1-1 10:00:00,2,3,4": ("bad_value", "date_time"),
    ",,2,3,x": ("bad_value", "price"),
    "NULL,,,3,4": ("missing_key", "srch_id"),
    "1,,NaN,3,4": ("missing_key", "prop_id"),
}

SKIPPED_LINES = ["", "\r", ",".join(COLUMNS), ",".join(COLUMNS) + "\r"]


@pytest.fixture(scope="module")
def checked(spark):
    lines = [
        (line_id, "log.csv", text)
        for line_id, text in enumerate(
            [*ACCEPTED_LINES, *REJECTED_LINES, *SKIPPED_LINES]
        )
    ]
    return validate_lines(
        create_small_df(
            spark, lines * 2, "line_id bigint, file_name string, raw_line string"
        ),
        COLUMNS,
    )


def test_valid_lines_are_cast_and_deduplicated(checked):
    assert collect_sorted_rows(accepted_rows(checked)) == [
        (line_id, *row) for line_id, row in enumerate(ACCEPTED_LINES.values())
    ]


def test_rejected_lines_keep_raw_text_and_first_error(checked):
    rejected = collect_sorted_rows(
        rejected_lines(checked), "line_id", "raw_line", "reason", "column_name"
    )
    assert [row[1:] for row in rejected] == [
        (text, *error) for text, error in REJECTED_LINES.items()
    ]


def test_fast_path_matches_full_validation(spark, monkeypatch):
    # Hypothesis cannot generate from possessive quantifiers; the greedy equivalents match a superset.
    patterns = [
        re.sub(r"(?<=[*?}])\+", "", csv_lines._PLAIN_SHAPES[sql_type])
        for sql_type in COLUMNS.values()
    ]
    raw_lines = set()

    @given(st.tuples(*(st.from_regex(pattern, fullmatch=True) for pattern in patterns)))
    @settings(deadline=None, suppress_health_check=[HealthCheck.too_slow])
    def generate_lines(fields):
        """Add a line that the fast path accepts, plus variants with extra digits appended to each field."""
        for index, num_digits in product(range(len(fields)), (0, 1, 10, 400)):
            raw_lines.add(
                ",".join(
                    [
                        *fields[:index],
                        fields[index] + "9" * num_digits,
                        *fields[index + 1 :],
                    ]
                )
            )

    generate_lines()
    rows = [(line_id, "log.csv", text) for line_id, text in enumerate(raw_lines)]
    lines_df = create_small_df(
        spark, rows, "line_id bigint, file_name string, raw_line string"
    )
    fast_path_rows = collect_sorted_rows(validate_lines(lines_df, COLUMNS))
    monkeypatch.setattr(
        csv_lines, "_PLAIN_SHAPES", dict.fromkeys(csv_lines._PLAIN_SHAPES, "never")
    )
    assert fast_path_rows == collect_sorted_rows(validate_lines(lines_df, COLUMNS))
    assert {row[-1] for row in fast_path_rows} == {None, *COLUMNS}


def test_parses_each_file_by_its_header_and_rejects_files_with_bad_headers(
    spark, tmp_path, configured
):
    files = {
        "a/log.csv": '\ufeffprice,"prop_id",date_time,srch_id\r\n'
        + "4.5,2,2024-01-01 10:00:00.25,1\r\n\r\n" * 40,
        "b/log.csv": "stars,row_id,srch_id,date_time,prop_id,price\n3,700,1,,2,\nx,701,1,,2,\n3,702,1,,2\n",
        "c/empty.csv": "",
        "c/misnamed.csv": "srch_id,date_time,prop_id,Price\n1,,2,4\n",
        "c/nameless.csv": "1,,2\n",
        "c/twice.csv": "srch_id,date_time,prop_id,price,prop_id\n1,,2,4,2\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    with configured(
        {"spark.sql.files.maxPartitionBytes": 500, "spark.sql.files.openCostInBytes": 1}
    ):
        validated_df = validate_lines_by_header(
            read_lines(spark, f"{tmp_path}/*"), COLUMNS, optional=["stars"]
        )
    assert collect_sorted_rows(accepted_rows(validated_df)) == [
        *(
            (line_id, 1, datetime(2024, 1, 1, 10, 0, 0, 250_000), 2, None, 4.5, 1)
            for line_id in range(2, 81, 2)
        ),
        (700, 1, None, 2, 3, None, 0),
    ]
    assert collect_sorted_rows(
        rejected_lines(validated_df), "file_name", "reason", "column_name"
    ) == [
        ("log.csv", "bad_value", "stars"),
        ("log.csv", "field_count", None),
        ("misnamed.csv", "bad_header", "Price,price"),
        ("nameless.csv", "bad_header", "1,,2,srch_id,date_time,prop_id,price"),
        ("twice.csv", "bad_header", "prop_id"),
    ]


def test_line_ids_are_consecutive_across_files_and_splits(spark, tmp_path, configured):
    raw_lines = [f"line {number}\r" if number % 7 else "" for number in range(900)]
    for name, file_lines in (("b.csv", raw_lines[400:]), ("a.csv", raw_lines[:400])):
        (tmp_path / name).write_bytes(
            "".join(f"{text}\n" for text in file_lines).encode()
        )
    with configured(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    ):
        assert collect_sorted_rows(
            read_lines(spark, str(tmp_path)), "line_id", "raw_line"
        ) == list(enumerate(raw_lines, start=1))


def test_lines_are_not_checkpointed_and_ids_are_stable_across_split_sizes(
    spark, tmp_path, configured, as_if_large
):
    raw_lines = [f"{number} {'x' * 300}" for number in range(9_000)]
    for part in range(3):
        (tmp_path / f"{part}.csv").write_text(
            "\n".join(raw_lines[part * 3_000 : (part + 1) * 3_000])
        )
    (tmp_path / "1-empty.csv").touch()
    checkpoint_root = Path(urlparse(get_checkpoint_root(spark)).path)
    existing_paths = set(checkpoint_root.rglob("*"))
    with configured(
        {
            "spark.sql.files.maxPartitionBytes": 200_000,
            "spark.sql.files.openCostInBytes": 1,
        }
    ):
        lines_df = read_lines(spark, str(tmp_path))
        with as_if_large(10):
            shuffled_df = read_lines(spark, str(tmp_path))
    assert (
        0
        < sum(
            path.stat().st_size
            for path in set(checkpoint_root.rglob("*")) - existing_paths
            if path.is_file()
        )
        < 100_000
    )
    assert lines_df.sparkSession is spark

    expected = [
        (number + 1, text, number % 3_000 == 0) for number, text in enumerate(raw_lines)
    ]
    with configured(
        {
            "spark.sql.files.maxPartitionBytes": 70_000,
            "spark.sql.files.minPartitionNum": 50,
        }
    ):
        for df in (lines_df, shuffled_df):
            assert (
                collect_sorted_rows(df, "line_id", "raw_line", "opens_file") == expected
            )
        assert collect_sorted_rows(
            lines_df.filter("file_name = '2.csv' AND raw_line LIKE '7000 %'"), "line_id"
        ) == [(7_001,)]
