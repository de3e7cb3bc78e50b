"""Run any job from the command line: ``python -m spectraloom JOB DATA_DIR [--output DIR]``."""

import argparse
import ast
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spectraloom import plans, streaming

Jobs = dict[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}


def _parse_literal_arg(assignment: str) -> tuple[str, object]:
    name, _, raw_value = assignment.partition("=")
    try:
        return name, ast.literal_eval(raw_value)
    except (SyntaxError, ValueError):
        return name, raw_value


def _resolve_import_arg(assignment: str) -> tuple[str, object]:
    name, _, import_path = assignment.partition("=")
    return name, pkgutil.resolve_name(import_path)


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spectraloom", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        options = list(inspect.signature(job).parameters)[2:]
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(options=[], known=options)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="print N rows of the result",
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as a new Parquet table"
        )
        if "output_dir" in options:
            subparser.add_argument(
                "--output",
                metavar="DIR",
                help="the folder for the job's own tables and files",
            )
        if settable := ", ".join(
            option for option in options if option != "output_dir"
        ):
            kwargs = {"dest": "options", "action": "append"}
            subparser.add_argument(
                "--set",
                type=_parse_literal_arg,
                metavar="NAME=VALUE",
                help=f"one of: {settable}",
                **kwargs,
            )
            subparser.add_argument(
                "--use",
                type=_resolve_import_arg,
                metavar="NAME=MODULE:OBJECT",
                help="set by import",
                **kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    options = dict(args.options)
    if unknown := set(options) - set(args.known):
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown))}")
    if getattr(args, "output", None):
        options["output_dir"] = args.output

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"spectraloom {args.job}").getOrCreate()
    result_df = jobs[args.job](spark, args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
        result_df = spark.read.parquet(args.save)
    if args.show:
        result_df.show(args.show)
