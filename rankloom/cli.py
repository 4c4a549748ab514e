"""The command line: load or profile raw logs, or train a ranker and write the ranking."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rankloom.models.boosting import BoostingSettings
from rankloom.operators.splitting import DEFAULT_SEED, TRAIN_SHARE
from rankloom.plans.exploration import write_profile_reports
from rankloom.plans.features import FeatureBlocks
from rankloom.plans.ingest import (
    RejectedFilesError,
    csv_source,
    ingest_log,
    load_csv_logs,
    require_valid_rows,
)
from rankloom.plans.ranking import (
    BOOST_TREE,
    HOTEL_NETWORK,
    MODELS,
    RunSettings,
    rank_from_lines,
    rank_from_logs,
    rank_from_subsets,
)
from rankloom.schema import LOG_NAME, TEST, TRAIN
from rankloom.session import build_session
from rankloom.sources.csv_lines import ABSENT_COLUMNS
from rankloom.sources.store import MissingTableError, Workspace
from rankloom.sources.tables import fingerprint_files


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument(
        "--workspace",
        required=True,
        help="folder for stored tables, models, reports and rankings",
    )
    common_args.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )

    file_args = argparse.ArgumentParser(add_help=False)
    file_args.add_argument(
        "--train", required=True, help="file, folder or pattern of the labelled log"
    )
    file_args.add_argument(
        "--test", required=True, help="file, folder or pattern of the log to be ranked"
    )
    file_args.add_argument(
        "--rebuild",
        action="store_true",
        help="read the logs again even if their results are stored",
    )

    log_args = argparse.ArgumentParser(add_help=False, parents=[file_args])
    log_args.add_argument(
        "--format",
        choices=("csv", "parquet"),
        default="csv",
        help="delivered CSV or typed Parquet",
    )

    feature_args = argparse.ArgumentParser(add_help=False)
    feature_args.add_argument(
        "--rates", action="store_true", help="add each hotel's click and booking rates"
    )
    feature_args.add_argument(
        "--statistics",
        action="store_true",
        help="add statistics of each hotel's attributes",
    )
    feature_args.add_argument(
        "--composites", action="store_true", help="add comparisons of price and stars"
    )
    feature_args.add_argument(
        "--positions",
        action="store_true",
        help="add each hotel's usual display position",
    )
    feature_args.add_argument(
        "--holdout-safe",
        action="store_true",
        help="keep validation outcomes out of features",
    )
    feature_args.add_argument(
        "--train-share",
        type=float,
        default=TRAIN_SHARE,
        help="share of the searches to train on",
    )

    model_args = argparse.ArgumentParser(add_help=False)
    model_args.add_argument("--model", choices=MODELS, default=BOOST_TREE)
    model_args.add_argument(
        "--seed",
        type=int,
        default=DEFAULT_SEED,
        help="seed of the split and of training",
    )
    model_args.add_argument(
        "--standardize",
        action="store_true",
        help="scale a network's inputs over all subsets",
    )
    model_args.add_argument(
        "--trees",
        type=int,
        default=BoostingSettings.trees,
        help="number of boosted trees",
    )
    model_args.add_argument(
        "--epochs",
        type=int,
        default=HOTEL_NETWORK.epochs,
        help="number of epochs of a network",
    )

    parser = argparse.ArgumentParser(prog="rankloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, handler, parents in (
        ("load", _load_command, [file_args]),
        ("profile", _profile_command, [log_args]),
        ("run", _run_command, [log_args, feature_args, model_args]),
        ("train", _train_command, [model_args]),
    ):
        subparsers.add_parser(
            name, parents=[common_args, *parents], help=handler.__doc__
        ).set_defaults(action=handler)
    return parser


def _load_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Type and store CSV logs by the headers of their files, and report the files that are refused."""
    logs_df = load_csv_logs(
        options.train,
        options.test,
        Workspace(spark, options.workspace),
        options.rebuild,
    )
    logs_df.groupBy(LOG_NAME, ABSENT_COLUMNS).count().orderBy(
        LOG_NAME, ABSENT_COLUMNS
    ).show(50)
    print(options.workspace)


def _profile_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report on the raw logs, without cleaning or training."""
    workspace = Workspace(spark, options.workspace)

    def read_log(path: str, log_name: str) -> DataFrame:
        if options.format == "parquet":
            return spark.read.parquet(path)
        return require_valid_rows(
            ingest_log(csv_source(spark, path), log_name, workspace, options.rebuild)
        )

    report_workspace = workspace.within("reports")
    reports = write_profile_reports(
        read_log(options.train, TRAIN), read_log(options.test, TEST), report_workspace
    )
    reports["profile"].orderBy("section", "subject", "metric").show(100, truncate=False)
    print(report_workspace.root)


def _run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build features from the logs, train a ranker and write the ranking."""
    blocks = FeatureBlocks(
        options.rates, options.statistics, options.composites, options.positions
    )
    settings = replace(
        _build_run_settings(options),
        blocks=blocks,
        holdout_safe=options.holdout_safe,
        train_share=options.train_share,
    )
    paths = (options.train, options.test)
    workspace = Workspace(spark, options.workspace)
    if options.format == "parquet":
        fingerprint = None if options.rebuild else fingerprint_files(spark, *paths)
        run = rank_from_logs(
            *map(spark.read.parquet, paths), workspace, settings, fingerprint
        )
    else:
        run = rank_from_lines(
            *(csv_source(spark, path) for path in paths),
            workspace,
            settings,
            options.rebuild,
        )
    print(run.submission)


def _train_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train and rank from the subsets that an earlier run stored, reading no log."""
    print(
        rank_from_subsets(
            Workspace(spark, options.workspace), _build_run_settings(options)
        ).submission
    )


def _build_run_settings(options: argparse.Namespace) -> RunSettings:
    return RunSettings(
        options.model,
        options.seed,
        standardize=options.standardize,
        boosting=BoostingSettings(options.trees),
        network=replace(HOTEL_NETWORK, epochs=options.epochs),
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. The last line printed is its output path."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rankloom").setLevel(logging.INFO)
    try:
        options.action(build_session(options.master), options)
    except (MissingTableError, RejectedFilesError) as error:
        parser.exit(1, f"rankloom: {error}\n")
