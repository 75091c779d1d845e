"""Run a job from the command line: ``python -m tagtide JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
import os
import typing
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tagtide.catalog import jobs
from tagtide.session import create_local_session


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Expose a job parameter as a CLI option with the same name and type."""
    param_type = parameter.annotation
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {"type": next(iter(typing.get_args(param_type)), param_type)}
        if typing.get_origin(param_type) is tuple:
            kwargs["nargs"] = "+"
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tagtide", description="Keyword feeds and text analytics for short posts."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument("data_dir", help="the folder of input tables")
        job_parser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(job_parser, parameter)
    return parser


def _session() -> SparkSession:
    """Return the active session or the one configured by ``spark-submit``, falling back to a local session."""
    if SparkSession.getActiveSession() or "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return create_local_session()


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("output")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tagtide").setLevel(logging.INFO)
    result = jobs()[job_name](_session(), **options)
    if output_path is None:
        result.show()
    else:
        result.write.parquet(output_path)


if __name__ == "__main__":
    main()
