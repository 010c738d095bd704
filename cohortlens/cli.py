"""Run a job from the command line. Each keyword argument of the job is an option."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from cohortlens.jobs import discover_jobs
from cohortlens.operators.case_rules import CaseDefinition
from cohortlens.session import build_session
from cohortlens.sources.cdm import CatalogSchema, Location, Source
from cohortlens.sources.jdbc import JdbcConnection, JdbcSchema
from cohortlens.sources.storage import escape_glob
from cohortlens.study import StudyWindow, YearRange


def year_range(text: str) -> YearRange:
    """Parse ``FIRST:LAST``, where either year may be omitted."""
    first, last = (int(year) if year else None for year in text.split(":"))
    return YearRange(first, last)


def study_window(text: str) -> StudyWindow:
    """Parse ``START:END`` as two ISO dates."""
    start, end = map(date.fromisoformat, text.split(":"))
    return StudyWindow(start, end)


def setting(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE``."""
    key, value = text.split("=", 1)
    return key, value


def connection_file(path: str) -> JdbcConnection:
    """Load JDBC connection settings from a JSON file, which keeps passwords off the command line."""
    return JdbcConnection(**json.loads(Path(path).read_text(encoding="utf-8")))


# Maps each supported type annotation to its argparse settings.
_OPTION_TYPES = {
    int: {"type": int},
    int | None: {"type": lambda text: int(text) if text else None},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat},
    StudyWindow: {"type": study_window, "metavar": "START:END"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[YearRange]: {"type": year_range, "nargs": "+", "metavar": "FIRST:LAST"},
    Sequence[CaseDefinition]: {
        "type": CaseDefinition.parse,
        "nargs": "+",
        "metavar": "NAME=RULE,...",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="cohortlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        reads_source = "source" in inspect.signature(job).parameters
        if reads_source:
            command.add_argument(
                "location",
                help="a folder of Parquet tables, catalog:SCHEMA or database:SCHEMA",
            )
            command.add_argument(
                "--cohort-location", help="where the cohort table is, if elsewhere"
            )
            command.add_argument(
                "--cohort-table", default="cohort", help="default: %(default)s"
            )
            command.add_argument(
                "--vocabulary-location",
                help="where the vocabulary and cdm_source are, if elsewhere",
            )
            command.add_argument(
                "--source-name", help="a label to use instead of the one in cdm_source"
            )
        command.add_argument(
            "--connection",
            type=connection_file,
            required=not reads_source,
            help="JSON file with url and properties",
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="also store the returned rows as a new Parquet table",
        )
        command.add_argument(
            "--conf",
            type=setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="override a Spark setting",
        )
        for option in _get_job_options(job):
            required = option.default is option.empty
            defaults = (
                option.default
                if isinstance(option.default, tuple)
                else [option.default]
            )
            command.add_argument(
                f"--{option.name.replace('_', '-')}",
                required=required,
                default=option.default,
                help=None if required else f"default: {' '.join(map(str, defaults))}",
                **_OPTION_TYPES[option.annotation],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)

    def parse_location(text: str | None) -> Location | None:
        prefix, _, schema = (text or "").partition(":")
        if prefix == "database":
            return JdbcSchema(
                args.connection or parser.error(f"{text} needs --connection"), schema
            )
        return CatalogSchema(schema) if prefix == "catalog" else text

    job_input = args.connection
    if "location" in args:
        job_input = Source(
            parse_location(args.location),
            parse_location(args.cohort_location),
            args.cohort_table,
            parse_location(args.vocabulary_location),
            args.source_name,
        )
    job = discover_jobs()[args.job]
    spark = build_session(overrides=dict(args.conf))
    result_df = job(
        spark,
        job_input,
        **{option.name: getattr(args, option.name) for option in _get_job_options(job)},
    )
    if args.save:
        result_df.write.parquet(args.save)
        result_df = spark.read.parquet(escape_glob(args.save))
    result_df.show(truncate=60)


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]
