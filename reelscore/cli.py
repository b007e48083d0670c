"""Command-line interface: ``python -m reelscore JOB INPUT_DIR [--output-dir DIR] [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelscore.plans import (
    archive,
    assessment,
    exploration,
    learning,
    maintenance,
    modelling,
    network,
    preparation,
    profiling,
    recommendation,
    reuse,
    tuning,
)
from reelscore.session import build_session
from reelscore.sources.folders import Folder
from reelscore.sources.snapshots import publish
from reelscore.streaming import ingest, online, outcomes, totals

JOB_MODULES = (
    *(archive, preparation, profiling, exploration, modelling, tuning, assessment),
    *(
        reuse,
        recommendation,
        learning,
        network,
        maintenance,
        ingest,
        totals,
        outcomes,
        online,
    ),
)
INPUT_HELP = {
    "data_dir": "folder of the input tables, each named <table>.parquet",
    "archive_dir": "folder with text files under ratings/ and movies/",
}
OPTION_HELP = {
    "splits_dir": "output folder of earlier split jobs, to use their tables instead of drawing",
    "model_dir": "folder of a published model, to use it instead of fitting one",
    "final_dir": "folder of the published model in use",
    "refit_dir": "folder of the published model that challenges it",
}

Job = Callable[..., DataFrame]


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return jobs by name: public functions that take an input directory and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _get_input_param(function)
        and inspect.signature(function).return_annotation is DataFrame
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, based on the job's docstring and signature."""
    parser = argparse.ArgumentParser("reelscore", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("input_dir", help=INPUT_HELP[_get_input_param(job)])
        subparser.add_argument(
            "--output-dir", help="folder for the job's tables and its result"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows of the result to print"
        )
        for option, default in _get_job_options(job).items():
            flag = f"--{option.replace('_', '-')}"
            help_text = OPTION_HELP.get(option, f"({default})")
            subparser.add_argument(
                flag, type=type(default), default=default, help=help_text
            )
        subparser.set_defaults(job=job)
    return parser


def run(
    spark: SparkSession,
    job: Job,
    input_dir: str,
    output_dir: str | None,
    **options: Any,
) -> DataFrame:
    """Run a job and, if ``output_dir`` is set, publish its result under ``results/<job>``."""
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    result = job(spark, input_dir, **options)
    if output_dir is None:
        return result
    return publish(
        Folder(spark, output_dir) / "results" / job.__name__, {"rows": result}
    )["rows"]


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the job named on the command line, and print the first rows of its result."""
    args = build_parser(modules).parse_args(argv)
    options = {option: getattr(args, option) for option in _get_job_options(args.job)}
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelscore").setLevel(logging.INFO)

    spark = build_session(args.master)
    result = run(spark, args.job, args.input_dir, args.output_dir, **options)
    result.show(args.rows, truncate=60)


def _get_job_options(job: Job) -> dict[str, Any]:
    """Return a job's keyword-only parameters and their defaults."""
    return inspect.unwrap(job).__kwdefaults__ or {}


def _get_input_param(function: Callable) -> str | None:
    parameters = inspect.signature(function).parameters
    return next((name for name in INPUT_HELP if name in parameters), None)
