"""Command-line interface: `python -m swellhouse <job> <data_dir> [options]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame

from swellhouse.failures import watching_failures
from swellhouse.registry import discover_entry_points
from swellhouse.session import build_session
from swellhouse.storage.scratch import run_with_scratch_cleanup
from swellhouse.streaming.runner import Pace


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI argument for each job parameter. Non-optional dates are required, so a scheduler must pass them."""
    parser.add_argument("data_dir", help="folder of the raw tables")
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, some rows are shown",
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if isinstance(default, Pace):
            parser.add_argument(
                "--interval",
                dest=parameter.name,
                type=lambda text: Pace(interval=text),
                default=default,
                help="keep running and look for new files this often, as in '5 minutes'",
            )
        elif default is parameter.empty:
            parser.add_argument(option, type=parameter.annotation, required=True)
        elif isinstance(default, date):
            parser.add_argument(
                option,
                type=type(default).fromisoformat,
                required=True,
                help=f"as in {default}",
            )
        else:
            arg_type = (
                get_args(parameter.annotation)[0] if default is None else type(default)
            )
            parser.add_argument(
                option,
                type=date.fromisoformat if arg_type is date else arg_type,
                default=default,
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="swellhouse", description="Run one job of the surf conditions warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_entry_points().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
    return parser


def _deliver(output: str | None, result: DataFrame) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job to completion, then exit with a non-zero status if it reported any failures.

    The job's intermediate scratch files are deleted, so scheduled runs do not fill the shared directory.
    """
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("swellhouse").setLevel(logging.INFO)
    spark = build_session(f"swellhouse {job.__name__}")
    with watching_failures() as failures:
        run_with_scratch_cleanup(
            spark, partial(job, spark, **options), partial(_deliver, output)
        )
    if failures:
        raise SystemExit(f"{job.__name__} failed: {'; '.join(failures)}")


if __name__ == "__main__":
    main()
