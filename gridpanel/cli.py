"""Command-line interface with one subcommand per job and options derived from its parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, is_dataclass, replace
from datetime import date

from gridpanel import jobs
from gridpanel.session import build_session
from gridpanel.storage.outputs import OutputFolder


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show its first rows. With ``--output``, also write all rows to ``result``."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = getattr(jobs, options["job"])
    try:
        job_kwargs = dict(_settings(job, options))
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("gridpanel").setLevel(logging.INFO)
    spark = build_session()
    result = job(spark, options["data_dir"], **job_kwargs)
    if options["output_dir"]:
        out = OutputFolder(spark, options["output_dir"])
        result = (out.write_csv if options["csv"] else out.write)("result", result)
    result.show(options["show"], truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridpanel", description="Run one job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="folder of input tables or raw files")
        subparser.add_argument(
            "--output", dest="output_dir", help="folder for the job's tables"
        )
        subparser.add_argument(
            "--csv", action="store_true", help="store the result as headed CSV"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        for param_name, default in _get_job_defaults(job).items():
            if param_name != "output_dir":
                fields = (
                    asdict(default) if is_dataclass(default) else {param_name: default}
                )
                _add_options(subparser, fields)
    return parser


def _add_options(parser: argparse.ArgumentParser, defaults: dict[str, object]) -> None:
    for name, default in defaults.items():
        is_list = isinstance(default, tuple)
        value_type = type(default[0] if is_list else default)
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=date.fromisoformat if value_type is date else value_type,
            nargs="+" if is_list else None,
            default=default,
            help="(default: %(default)s)",
        )


def _settings(
    job: Callable, options: dict[str, object]
) -> Iterator[tuple[str, object]]:
    for name, default in _get_job_defaults(job).items():
        if is_dataclass(default):
            yield name, replace(
                default, **{field: options[field] for field in asdict(default)}
            )
        else:
            yield name, options[name]


def _get_job_defaults(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
