"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from starspan.jobs import get_all_jobs
from starspan.plans.named_tables import load_star_from_catalog
from starspan.plans.star_load import LOAD_LOG
from starspan.session import build_session
from starspan.sources.store import TableStore
from starspan.sources.tables import write_table

_DEFAULT_HELP = {
    "output_dir": "where the job keeps its tables; default: a new folder in spark.checkpoint.dir",
    "batches_per_load": "how many batches are published together; default: all pending ones",
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected job and save or show its result. ``jobs`` defaults to the warehouse jobs."""
    options = vars(_build_parser(jobs or get_all_jobs()).parse_args(argv))
    job = options.pop("job")
    save_to = options.pop("save_to", None)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starspan").setLevel(logging.INFO)

    result = job(build_session(), **options)
    if save_to:
        write_table(result, save_to)
    elif result is not None:
        result.show(truncate=False)


def compact(spark: SparkSession, store_dir: str) -> None:
    """Compact a job's stored tables, merging corrections and small writes to speed up reads."""
    store = TableStore(spark, store_dir)
    if not store.version:
        raise FileNotFoundError(f"{store_dir} has no published tables")
    store.compact()
    store.publish()


def load_named(
    spark: SparkSession, raw_namespace: str, warehouse_namespace: str
) -> DataFrame:
    """Load the warehouse from raw catalog tables, publish to the catalog and return the load log."""
    return load_star_from_catalog(spark, raw_namespace, warehouse_namespace).read(
        LOAD_LOG
    )


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "starspan", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder of source tables")
        command.add_argument(
            "--save-to", help="a new folder for the result, instead of showing it"
        )
        _add_job_options(command, job)
    for task in (compact, load_named):
        command = subparsers.add_parser(
            task.__name__, help=task.__doc__, description=task.__doc__
        )
        command.set_defaults(job=task)
        for name in list(inspect.signature(task).parameters)[1:]:
            command.add_argument(name)
    return parser


def _add_job_options(command: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each optional job parameter, parsed according to its type annotation."""
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        command.add_argument(
            f"--{name.replace('_', '-')}",
            type=arg_type.fromisoformat if issubclass(arg_type, date) else arg_type,
            nargs="*" if get_origin(parameter.annotation) is Sequence else None,
            default=parameter.default,
            help=_DEFAULT_HELP.get(name, "default: %(default)s"),
        )
