"""Command-line interface: ``python -m sonolake <job> --tables ... --output ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_args

from pyspark.sql import DataFrame

from sonolake import plans, streaming
from sonolake.functions.times import utc_now
from sonolake.operators.iterations import IterationFailed
from sonolake.runtime import build_session
from sonolake.settings import CONF_PREFIX
from sonolake.sources.tables import SchemaMismatch

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}

_LOCATION_HELP = {
    "tables": "folder of the input tables, unless a database is configured",
    "output": "folder for all results",
    "files": "folder of raw files to use as the file store",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and show or save the resulting DataFrame."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    conf = {
        CONF_PREFIX + name: options[name] for name in _LOCATION_HELP if options[name]
    }
    spark = build_session(options["master"], conf | dict(options["conf"]))
    job = JOBS[options["job"]]
    try:
        result = job(
            spark,
            **{option.name: options[option.name] for option in _get_job_options(job)},
        )
    except (IterationFailed, SchemaMismatch) as error:
        logging.getLogger(__name__).error("%s", error)
        return 1
    if options["save"]:
        result.write.parquet(options["save"])
    else:
        result.show(options["show"], truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    for name, help_text in _LOCATION_HELP.items():
        common.add_argument(f"--{name}", metavar="FOLDER", help=help_text)
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    common.add_argument(
        "--conf", metavar="KEY=VALUE", action="append", default=[], type=_parse_setting
    )
    common.add_argument(
        "--save", metavar="FOLDER", help="new folder for the returned rows"
    )
    common.add_argument(
        "--show", metavar="N", type=int, default=20, help="rows to print otherwise"
    )
    parser = argparse.ArgumentParser(prog="sonolake")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=doc.splitlines()[0].replace("%", "%%"),
            description=doc,
        )
        for option in _get_job_options(job):
            arg_type, *_ = get_args(option.annotation) or [option.annotation]
            kwargs = {
                bool: {"action": "store_true"},
                datetime: {"type": _parse_timestamp},
            }.get(arg_type)
            flag = f"--{option.name.replace('_', '-')}"
            subparser.add_argument(
                flag, default=option.default, **(kwargs or {"type": arg_type})
            )
    return parser


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    parameters = inspect.signature(job, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind == parameter.KEYWORD_ONLY
    ]


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_timestamp(text: str) -> datetime:
    return utc_now() if text == "now" else datetime.fromisoformat(text)
