"""Build command-line arguments from job signatures."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from typing import Any, NoReturn

from coverbook.cli.commands import run_stream, write_report
from coverbook.plans.entities import ENTITIES
from coverbook.schemas import INCREMENTAL_TABLES, RAW_TABLES
from coverbook.sources.jdbc import JdbcSource
from coverbook.stages.repair import REPAIRS
from coverbook.streaming.base import StreamingJob
from coverbook.warehouse.merges import BATCH_INTERVALS

_PARSE_DATE = date.fromisoformat
_VERSIONED_ENTITIES = [
    name for name, entity in ENTITIES.items() if entity.raw_table in INCREMENTAL_TABLES
]


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


# Parameter names have the same meaning across jobs, so each argument is defined once.
ARGUMENTS = {
    "raw_base": {"help": "folder that holds the raw tables"},
    "cleansed_base": {"help": "folder that holds each entity's cleansed rows"},
    "validated_base": {
        "help": "folder that holds each entity's valid and quarantined rows"
    },
    "deduplicated_base": {"help": "folder that holds each entity's latest rows"},
    "policies_path": {"help": "folder of deduplicated policies"},
    "customers_path": {"help": "folder of cleansed customers"},
    "out_base": {"help": "folder to write under"},
    "trusted_base": {
        "help": "folder where reports with the same --through share refined tables"
    },
    "warehouse_base": {"help": "folder that holds the warehouse's tables"},
    "work_base": {
        "help": "folder for each stage's output; by default inside the warehouse"
    },
    "database": {"help": "catalog database in which tables are registered"},
    "raw_database": {"help": "catalog database in which the raw tables are registered"},
    "entity": {"choices": _VERSIONED_ENTITIES, "help": "the kind of record to process"},
    "entities": {
        "choices": ENTITIES,
        "nargs": "+",
        "help": "the kinds of record to process",
    },
    "table": {"choices": INCREMENTAL_TABLES, "help": "the raw table"},
    "tables": {"choices": RAW_TABLES, "nargs": "+", "help": "the raw tables"},
    "url": {"help": "JDBC URL of the policy system"},
    "user": {"help": "user name in the policy system"},
    "password_file": {"help": "file that holds the user's password"},
    "jdbc_options": {
        "type": _setting,
        "nargs": "+",
        "help": "name=value for Spark's JDBC reader",
    },
    "name": {"help": "name of the table to land"},
    "query": {"help": "SELECT statement for the source to run"},
    "split_column": {
        "help": "whole-number column by whose ranges the query is read in parallel"
    },
    "slices": {"type": int, "help": "number of slices read at once"},
    "only_slices": {
        "type": int,
        "nargs": "+",
        "help": "import just these slices again",
    },
    "run_day": {"type": _PARSE_DATE, "help": "the warehouse day, as yyyy-MM-dd"},
    "day": {
        "type": _PARSE_DATE,
        "nargs": "?",
        "help": "the last day to look at; by default today in UTC",
    },
    "kept_days": {
        "type": int,
        "help": "how many of the newest days stay in the fact table",
    },
    "ended_before": {
        "type": _PARSE_DATE,
        "help": "day before which all of a customer's policies ended",
    },
    "repairs": {
        "choices": REPAIRS,
        "nargs": "*",
        "help": "the rules whose repair is approved",
    },
    "run_days": {
        "type": _PARSE_DATE,
        "nargs": "+",
        "help": "warehouse days; by default all stored ones",
    },
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "ISO time in UTC; by default now",
    },
    "first_day": {"type": _PARSE_DATE, "help": "first run day"},
    "last_day": {"type": _PARSE_DATE, "help": "last run day"},
    "lag_days": {"type": int, "help": "days from a drop's extraction until it is due"},
    "days_per_pass": {
        "type": int,
        "help": "days loaded together; a stop loses at most these",
    },
    "through": {"type": _PARSE_DATE, "help": "latest extract date to use"},
    "old_through": {"type": _PARSE_DATE, "help": "latest extract date of the old fact"},
    "batch_length": {
        "choices": BATCH_INTERVALS,
        "help": "calendar period that one batch covers",
    },
    "customers_base": {
        "help": "folder that holds the raw customers, if they lie elsewhere"
    },
    "every": {"help": "keep running, at an interval such as '5 minutes'"},
    "files_per_batch": {
        "type": int,
        "help": "most files that one batch takes from each table",
    },
    "report_day": {"type": _PARSE_DATE, "help": "the day to report on"},
    "valuation_day": {
        "type": _PARSE_DATE,
        "help": "the day to which future money is discounted",
    },
    "cutoff": {"type": _PARSE_DATE, "help": "the day at which observation ends"},
    "first_month": {
        "type": _PARSE_DATE,
        "help": "any day of the first month to report",
    },
    "last_month": {"type": _PARSE_DATE, "help": "any day of the last month to report"},
    "days_ahead": {"type": int, "help": "how many days to look ahead"},
    "baseline_days": {
        "type": int,
        "help": "how many earlier days make a drop's usual size",
    },
    "places": {"type": int, "help": "customers to list per region"},
    "percentiles": {"type": int, "nargs": "+", "help": "percentiles to estimate"},
    "least_share": {
        "type": float,
        "help": "share of a table's rows from which a key is listed",
    },
    "discount_rate": {"type": float, "help": "yearly rate, such as 0.05"},
}


class Parser(argparse.ArgumentParser):
    """Parser that prints usage on invalid arguments and exits with status 1, like a failed job."""

    def error(self, message: str) -> NoReturn:
        self.print_usage(sys.stderr)
        self.exit(1, f"{self.prog}: {message}\n")


def add_command(subparsers: argparse.Action, command: Callable) -> None:
    """Register a subcommand using a function's name, docstring and parameters."""
    parser = _add_subparser(command, subparsers)
    _add_parameters(parser, command, skip=("spark",))
    parser.set_defaults(run=partial(_run_connected, command))


def add_report(subparsers: argparse.Action, report: Callable) -> None:
    """Register a report subcommand with the common arguments followed by report-specific ones."""
    parser = _add_subparser(report, subparsers)
    _add_parameters(parser, write_report, skip=("report", "spark", "options"))
    _add_parameters(
        parser, report, skip=("spark", "source", "marts", "out_base", "rules")
    )
    parser.set_defaults(run=partial(write_report, report))


def add_stream(subparsers: argparse.Action, job_cls: type[StreamingJob]) -> None:
    """Register a subcommand that instantiates and runs a streaming job."""
    parser = _add_subparser(job_cls, subparsers, job_cls.name)
    _add_parameters(parser, job_cls, skip=("spark",))
    _add_parameters(parser, run_stream, skip=("job", "spark", "options"))
    parser.set_defaults(run=partial(run_stream, job_cls))


def _connection(
    url: str,
    user: str,
    password_file: str,
    jdbc_options: Sequence[tuple[str, str]] = (),
) -> JdbcSource:
    return JdbcSource(url, user, password_file, dict(jdbc_options))


def _run_connected(command: Callable, *leading: Any, **arguments: Any) -> Any:
    """Run a command, passing any connection arguments as a ``JdbcSource`` in ``origin``."""
    if "url" in arguments:
        jdbc_params = inspect.signature(_connection).parameters
        arguments["origin"] = _connection(
            *[arguments.pop(name) for name in jdbc_params]
        )
    return command(*leading, **arguments)


def _add_subparser(
    function: Callable, subparsers: argparse.Action, name: str | None = None
) -> argparse.ArgumentParser:
    name = name or _to_kebab_case(function.__name__)
    description = inspect.getdoc(function)
    return subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )


def _add_parameters(
    parser: argparse.ArgumentParser, function: Callable, skip: Sequence[str]
) -> None:
    """Add parameters without defaults as positional arguments and the rest as options.

    Options with a date default are required; otherwise a scheduled job would always report on
    the same date.
    """
    for name, parameter in inspect.signature(function).parameters.items():
        if name in skip:
            continue
        if name == "origin":
            _add_parameters(parser, _connection, skip)
        elif parameter.default is parameter.empty:
            parser.add_argument(name, **ARGUMENTS[name])
        elif isinstance(parameter.default, date):
            parser.add_argument(
                f"--{_to_kebab_case(name)}", required=True, **ARGUMENTS[name]
            )
        else:
            parser.add_argument(
                f"--{_to_kebab_case(name)}",
                default=parameter.default,
                **ARGUMENTS[name],
            )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
