"""Test the CLI, from input CSV files on disk to the ranked output CSV."""

from pathlib import Path

import pyarrow.csv as csv
import pytest

from rankloom.cli import main
from rankloom.plans.ingest import IngestedLog
from rankloom.queries.ingest_sql import INGEST_SEARCH_LOGS
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def logs(tiny_dir, tmp_path) -> list[str]:
    """Write the tiny train and test logs as CSV files and return the CLI arguments that point to them."""
    cli_args = []
    for split in ("train", "test"):
        (tmp_path / split).mkdir()
        files_sql = f"SELECT file_name, list(raw_line ORDER BY line_id) AS lines FROM (SELECT DISTINCT * FROM {split}_lines)"
        for file in run_sql(f"{files_sql} GROUP BY file_name", tiny_dir).to_pylist():
            (tmp_path / split / file["file_name"]).write_bytes(
                "\n".join([*file["lines"], ""]).encode()
            )
        cli_args += [f"--{split}", str(tmp_path / split)]
    return cli_args


def read_submission_lines(stdout: str) -> list[str]:
    files = sorted(Path(stdout.splitlines()[-1]).glob("*.csv"))
    return [line for file in files for line in file.read_text().splitlines()[1:]]


def test_load_accepts_any_column_order_and_reports_invalid_headers(
    workspace, tiny_dir, tmp_path, caplog, capsys
):
    sql_by_file = {
        "train/swapped.csv": "SELECT prop_id, srch_id, * EXCLUDE (prop_id, srch_id, comp3_inv) FROM train_log",
        "train/wrong.csv": "SELECT * RENAME (position AS rank) FROM train_log",
        "test/labelled.csv": "SELECT *, 1 AS click_bool FROM test_log",
    }
    for name, sql in sql_by_file.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        csv.write_csv(run_sql(sql, tiny_dir), tmp_path / name)
    cli_args = [
        "--workspace",
        workspace.root,
        "--train",
        f"{tmp_path}/train",
        "--test",
        f"{tmp_path}/test",
    ]

    main(["load", *cli_args])
    expected = run_sql(
        "SELECT * REPLACE (NULL::INT AS comp3_inv) FROM train_log", tiny_dir
    )
    assert_same_rows(
        IngestedLog(workspace.table("train_log").read()).rows().toArrow(), expected
    )
    assert "refused wrong.csv" in caplog.text and "rank,position" in caplog.text
    with pytest.raises(SystemExit):
        main(["run", *cli_args])
    assert "labelled.csv is wrong in: click_bool" in capsys.readouterr().err


def test_rejects_unknown_model_before_reading_data(workspace, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "--workspace",
                workspace.root,
                "--train",
                "nowhere",
                "--test",
                "nowhere",
                "--model",
                "forest",
            ]
        )
    assert "forest" in capsys.readouterr().err


def test_train_reports_missing_model_subsets(workspace, capsys):
    with pytest.raises(SystemExit):
        main(["train", "--workspace", workspace.root])
    assert "model_subsets" in capsys.readouterr().err
