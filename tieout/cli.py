"""Command-line interface to compare two CSV inputs or tables, or run a built-in plan."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.csv_reports import DEFAULT_RESULT_PATH, STYLES, compare_csv
from tieout.operators.diff import diff
from tieout.operators.rules import RULES
from tieout.operators.summaries import verdict
from tieout.plans.catalog import PLANS
from tieout.session import build_session
from tieout.sources.csv_files import read_csv
from tieout.sources.filesystem import check_no_path_overlap
from tieout.sources.tables import write_table

_TABLE_FORMATS = ("parquet", "orc", "json", "csv")
_MISMATCH_EXIT_CODE = 3
_RESULT_HELP = "where to write the report; an earlier one is replaced"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid arguments, print an error and exit with status 2."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tieout").setLevel(logging.INFO)
    try:
        options.action(options)
    except (ValueError, AnalysisException) as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tieout", description="Reconcile keyed tables on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument("old", help="a file, folder or pattern")
    input_parser.add_argument("new", help="a file, folder or pattern")
    input_parser.add_argument("--keys", nargs="+", required=True, metavar="COLUMN")
    input_parser.add_argument("--values", nargs="+", required=True, metavar="COLUMN")
    format_parser = argparse.ArgumentParser(add_help=False)
    format_parser.add_argument("--format", choices=_TABLE_FORMATS, default="parquet")

    compare_parser = subparsers.add_parser(
        "compare",
        parents=[input_parser],
        help="write a CSV report on two header CSV inputs",
    )
    compare_parser.add_argument(
        "result", nargs="?", default=DEFAULT_RESULT_PATH, help=_RESULT_HELP
    )
    compare_parser.add_argument("--style", choices=STYLES, default="cell")
    compare_parser.set_defaults(action=_run_compare)

    diff_parser = subparsers.add_parser(
        "diff",
        parents=[input_parser, format_parser],
        help="write a Parquet report on two tables",
    )
    diff_parser.add_argument("result", help=_RESULT_HELP)
    diff_parser.add_argument("--rule", choices=RULES, default="cell")
    diff_parser.add_argument(
        "--null-safe-keys", action="store_true", help="let null keys match"
    )
    diff_parser.set_defaults(action=_run_diff)

    subparsers.add_parser(
        "check",
        parents=[input_parser, format_parser],
        help=f"count the differences of two tables; exits with {_MISMATCH_EXIT_CODE} if any",
    ).set_defaults(action=_run_check)

    run_parser = subparsers.add_parser(
        "run", help="run a plan on a folder of Parquet tables"
    )
    run_parser.add_argument("plan", choices=PLANS, metavar="plan")
    run_parser.add_argument("folder")
    run_parser.add_argument(
        "--output", help="store the result here as Parquet instead of showing it"
    )
    run_parser.add_argument(
        "--keep", help="keep the plan's reports and state here, and resume from them"
    )
    run_parser.set_defaults(action=_run_plan)

    subparsers.add_parser("plans", help="list the plans").set_defaults(
        action=_list_plans
    )
    return parser


def _run_compare(options: argparse.Namespace) -> None:
    compare_csv(
        build_session(),
        options.old,
        options.new,
        options.keys,
        options.values,
        options.result,
        options.style,
    )


def _run_diff(options: argparse.Namespace) -> None:
    spark = build_session()
    check_no_path_overlap(spark, options.result, [options.old, options.new])
    report_df = diff(
        *_read_inputs(spark, options),
        options.keys,
        options.values,
        rule=options.rule,
        null_safe_keys=options.null_safe_keys,
    )
    write_table(report_df, options.result)


def _run_check(options: argparse.Namespace) -> None:
    counts = verdict(
        *_read_inputs(build_session(), options), options.keys, options.values
    ).first()
    for name, value in counts.asDict().items():
        print(f"{name}: {value}")
    if not counts.agrees:
        raise SystemExit(_MISMATCH_EXIT_CODE)


def _read_inputs(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    return [
        (
            read_csv(spark, path)
            if options.format == "csv"
            else spark.read.load(path, options.format)
        )
        for path in (options.old, options.new)
    ]


def _run_plan(options: argparse.Namespace) -> None:
    plan = PLANS[options.plan]
    plan_kwargs = {"keep": options.keep} if options.keep else {}
    if plan_kwargs and "keep" not in inspect.signature(plan).parameters:
        raise ValueError(f"{options.plan} writes nothing that could be kept")
    spark = build_session()
    for output_path in filter(None, (options.output, options.keep)):
        check_no_path_overlap(spark, output_path, [options.folder])
    result_df = plan(spark, options.folder, **plan_kwargs)
    if options.output:
        write_table(result_df, options.output)
    else:
        result_df.show(truncate=False)


def _list_plans(_: argparse.Namespace) -> None:
    for name, plan in PLANS.items():
        print(f"{name}: {inspect.getdoc(plan)}")
