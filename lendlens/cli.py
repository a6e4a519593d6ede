"""The command line: `python -m lendlens <job> ...`, or the same arguments through spark-submit."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from lendlens.columns import SPLITS, TEST
from lendlens.errors import InputError, LendlensError
from lendlens.jobs import end_to_end
from lendlens.jobs.calibration import forecast_losses, release_calibrated
from lendlens.jobs.decisions import decide_applications, saved_threshold
from lendlens.jobs.delivery_decisions import update_delivery_decisions
from lendlens.jobs.explanation import (
    chart_model,
    explain_applicants,
    explain_model,
    record_reasons,
)
from lendlens.jobs.layers import build_bronze, build_gold, build_silver
from lendlens.jobs.scoring import predict
from lendlens.jobs.training import train_models
from lendlens.jobs.validation import report_validation
from lendlens.models.release import load_release
from lendlens.operators.explanations import TOP_FEATURES
from lendlens.plans.catalog import discover_queries
from lendlens.policy import LOSS_GIVEN_DEFAULT, MODELS, PRODUCTION_MODEL
from lendlens.session import build_session
from lendlens.sources import storage
from lendlens.sources.csv_files import CsvSettings
from lendlens.sources.layers import DEFAULT_FILES, FileCounts, read_split
from lendlens.sources.schemas import RAW_TABLES

MAX_DISPLAY_ROWS = 100

Command = Callable[[SparkSession, argparse.Namespace], None]


def _files(args: argparse.Namespace) -> FileCounts:
    return {split: getattr(args, f"{split}_files") for split in SPLITS}


def _file_count(text: str) -> int | None:
    if text == "auto":
        return None
    if not text.isdecimal() or not int(text):
        raise argparse.ArgumentTypeError("give a number from 1, or 'auto'")
    return int(text)


def _csv(args: argparse.Namespace) -> CsvSettings:
    single_line = (
        RAW_TABLES if args.single_line_text == [] else args.single_line_text or ()
    )
    return CsvSettings(
        dict.fromkeys(single_line, False) | dict.fromkeys(args.multiline_text, True),
        args.strict_columns,
    )


def bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the raw CSV tables into typed Parquet and show control totals."""
    build_bronze(spark, args.raw, args.bronze, _csv(args)).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build one row per applicant from the raw tables."""
    build_silver(spark, args.raw, args.silver, _files(args), _csv(args))


def gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the model-ready features from silver."""
    build_gold(spark, args.silver, args.gold, _files(args))


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, compare and save the four models."""
    train_models(spark, args.gold, args.models, leave_out=args.leave_out)


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and save the four models, and publish their validation report."""
    report_validation(spark, args.gold, args.models, args.output)


def calibrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the four models and save them with maps from their scores to true probabilities of default."""
    release_calibrated(spark, args.gold, args.models)


def losses(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store by risk band what the new applications are expected to lose under a calibrated release."""
    threshold = (
        saved_threshold(spark, args.models)
        if args.threshold is None
        else args.threshold
    )
    forecast = forecast_losses(
        read_split(spark, args.gold, TEST),
        args.models,
        threshold,
        args.loss_given_default,
    )
    storage.store(forecast, storage.join(args.output, "expected_losses"))


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish predictions for the new applicants with saved models."""
    predict(spark, args.gold, args.models, args.output)


def decide(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the production model, choose its threshold and decide the new applications."""
    decide_applications(spark, args.gold, args.output, leave_out=args.leave_out)


def deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the stored decisions up to date with delivered files of new and corrected applications."""
    update_delivery_decisions(
        spark, args.deliveries, args.raw, args.models, args.output
    )


def charts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train one model and publish the data of its summary, bar and dependence charts."""
    chart_model(spark, args.gold, args.output, args.model)


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the production model and attribute every validation score to the features."""
    explain_model(spark, args.gold, args.output)


def explain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show what moved some new applicants' scores under saved models."""
    release = load_release(spark, args.models, [args.model])
    features = explain_applicants(
        read_split(spark, args.gold, TEST), release, args.ids, args.features, args.model
    )
    features.show(len(args.ids) * args.features, truncate=False)


def reasons(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decide the new applications with the saved production model, and store readable reasons."""
    release = load_release(spark, args.models, [PRODUCTION_MODEL])
    threshold = (
        saved_threshold(spark, args.models)
        if args.threshold is None
        else args.threshold
    )
    record_reasons(read_split(spark, args.gold, TEST), release, args.output, threshold)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume silver, gold, models and predictions under one base folder."""
    chosen = args.stage or end_to_end.STAGES
    end_to_end.run_stages(
        spark,
        args.base,
        chosen,
        args.raw,
        args.rebuild,
        _files(args),
        csv=_csv(args),
        leave_out=args.leave_out,
    )
    if not args.stage:
        end_to_end.run_summary(spark, args.base).show(vertical=True)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of tables, and show or store its result."""
    chosen = discover_queries()[args.name]
    options = {"output": args.output} if args.output else {}
    if args.output and "output" not in inspect.signature(chosen).parameters:
        raise InputError(
            f"{args.name} keeps no tables of its own; use --save to store its result."
        )
    result = chosen(spark, args.tables, **options)
    if args.save:
        storage.store(result, storage.join(args.save, args.name))
    else:
        result.show(MAX_DISPLAY_ROWS)


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job. Locations may be on any file system that Spark can reach."""
    root = argparse.ArgumentParser(
        prog="lendlens", description="Credit-risk jobs on Spark."
    )
    commands = root.add_subparsers(required=True, metavar="job")

    def add(command: Command, *locations: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for location in locations:
            sub.add_argument(f"--{location}", required=True, metavar="FOLDER")
        return sub

    to_bronze = add(bronze, "raw", "bronze")
    to_silver = add(silver, "raw", "silver")
    to_gold = add(gold, "silver", "gold")
    training = add(train, "gold", "models")
    deciding = add(decide, "gold", "output")
    add(validate, "gold", "models", "output")
    add(calibrate, "gold", "models")
    add(score, "gold", "models", "output")
    add(deliveries, "deliveries", "raw", "models", "output")
    add(audit, "gold", "output")
    add(charts, "gold", "output").add_argument(
        "--model", choices=MODELS, default=PRODUCTION_MODEL
    )
    forecasting = add(losses, "gold", "models", "output")
    forecasting.add_argument(
        "--loss-given-default", type=float, default=LOSS_GIVEN_DEFAULT, metavar="SHARE"
    )
    for sub in (add(reasons, "gold", "models", "output"), forecasting):
        sub.add_argument("--threshold", type=float, help="by default the release's own")

    explaining = add(explain, "gold", "models")
    explaining.add_argument("ids", type=int, nargs="+", help="values of sk_id_curr")
    explaining.add_argument("--model", choices=MODELS, default=PRODUCTION_MODEL)
    explaining.add_argument(
        "--features",
        type=int,
        default=TOP_FEATURES,
        help="how many to show per applicant",
    )

    running = add(run, "base")
    running.add_argument(
        "--raw", metavar="FOLDER", help="the raw tables, if not in BASE/raw"
    )
    running.add_argument(
        "--stage",
        choices=end_to_end.STAGES,
        action="append",
        help="run only this stage",
    )
    running.add_argument(
        "--rebuild", action="store_true", help="redo finished stages too"
    )

    querying = add(query, "tables")
    querying.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    querying.add_argument(
        "--output",
        metavar="FOLDER",
        help="where a job keeps its tables and a stream resumes from",
    )
    querying.add_argument(
        "--save", metavar="FOLDER", help="store the result as Parquet in FOLDER/NAME"
    )

    for sub in (to_silver, to_gold, running):
        for split in SPLITS:
            hint = "a number, or 'auto' to write without a shuffle"
            sub.add_argument(
                f"--{split}-files",
                type=_file_count,
                default=DEFAULT_FILES[split],
                metavar="N",
                help=hint,
            )
    for sub in (training, deciding, running):
        sub.add_argument(
            "--leave-out",
            nargs="+",
            default=[],
            metavar="COLUMN",
            help="features that no model may see",
        )
    for sub in (to_bronze, to_silver, running):
        tables = {"choices": RAW_TABLES, "metavar": "TABLE"}
        sub.add_argument(
            "--single-line-text",
            nargs="*",
            **tables,
            help="CSV tables without line breaks in text; else all",
        )
        sub.add_argument(
            "--multiline-text",
            nargs="+",
            default=[],
            **tables,
            help="CSV tables with line breaks in text",
        )
        sub.add_argument(
            "--strict-columns",
            action="store_true",
            help="fail if a CSV file lacks a declared column",
        )
    return root


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("lendlens").setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except LendlensError as error:
        print(f"lendlens: {error}", file=sys.stderr)
        return 1
    return 0
