"""Command-line interface that exposes each public ``Jobs`` method as a subcommand."""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carelake.jobs import Jobs
from carelake.quality.data_tests import DataTestResult
from carelake.session import create_local_session
from carelake.storage.lake import Lake

MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 if data tests fail, so a scheduler can stop the pipeline."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("carelake").setLevel(logging.INFO)

    spark = (
        create_local_session()
        if options.pop("local")
        else SparkSession.builder.getOrCreate()
    )
    root = options.pop("lake")
    output_path = options.pop("output")
    job = options.pop("job")
    lake = Lake(spark, root) if root else Lake.scratch(spark)
    jobs = Jobs(lake, options.pop("data"), options.pop("raw_in_data"))

    result = job(jobs, **options)
    if isinstance(result, DataTestResult):
        _output_result(result.report, output_path)
        return 0 if result.passed else 1
    _output_result(result, output_path)
    return 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="carelake", description="Run a health data job on Spark."
    )
    parser.add_argument(
        "--lake", help="folder that keeps the results; by default a scratch folder"
    )
    parser.add_argument(
        "--data", default=".", help="folder of the delivered Parquet tables"
    )
    parser.add_argument(
        "--raw-in-data", action="store_true", help="use that folder's raw tables"
    )
    parser.add_argument("--local", action="store_true", help="run on this machine only")
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in vars(Jobs).items():
        if inspect.isfunction(job) and not name.startswith("_"):
            doc = inspect.getdoc(job)
            subparser = subparsers.add_parser(
                _to_kebab_case(name), help=doc, description=doc
            )
            subparser.set_defaults(job=job)
            for parameter in list(inspect.signature(job).parameters.values())[1:]:
                _add_parameter(subparser, parameter)
    return parser


def _add_parameter(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    converter = getattr(parameter.annotation, "fromisoformat", parameter.annotation)
    option = f"--{_to_kebab_case(parameter.name)}"
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(parameter.name, type=converter)
    elif converter is bool:
        parser.add_argument(option, action="store_true")
    else:
        parser.add_argument(
            option, type=converter, default=default, help=f"default: {default}"
        )


def _output_result(result: object, output_path: str | None) -> None:
    if not isinstance(result, DataFrame):
        print(result)
    elif output_path:
        result.write.parquet(output_path)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
