"""Run one job, and show or write its result."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from beatbook import extracts, models, plans, schemas, streaming
from beatbook.operators.joins import JOIN_METHODS
from beatbook.session import get_local_session, get_spark_submit_session
from beatbook.sources.csv_files import Paths
from beatbook.sources.tables import ALL_INCIDENTS, FORMATS, Input, Source

_INCIDENT_TABLES = (ALL_INCIDENTS, *schemas.TABLES)

# Maps a job parameter's type annotation to its ``add_argument`` keyword arguments.
_OPTION_STYLES = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    str: {},
    str | None: {},
    Paths: {"nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all incident jobs, keyed by name."""
    return collect_jobs(
        importlib.import_module(module_info.name)
        for package in (plans, streaming, models, extracts)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )


def collect_jobs(modules: Iterable[ModuleType]) -> dict[str, Callable[..., DataFrame]]:
    """Collect public functions that take a SparkSession and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    types = function.__annotations__
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and types.get("spark") is SparkSession
        and types.get("return") is DataFrame
    )


class _AddTable(argparse.Action):
    """Collect ``--table NAME PATH...`` options into a source. ``const`` lists the valid names."""

    def __call__(self, parser, namespace, values, option_string=None):
        name, *paths = values
        if name not in self.const or not paths:
            parser.error(
                f"--table takes one of {', '.join(self.const)}, then its paths"
            )
        namespace.source = {
            **(namespace.source or {}),
            name: list(map(_as_input, paths)),
        }


def _as_input(written: str) -> Input:
    file_format, separator, path = written.partition("=")
    return (
        Input(path, file_format)
        if separator and file_format in FORMATS
        else Input.of(written)
    )


def _add_parameter(
    subparser: argparse.ArgumentParser,
    parameter: inspect.Parameter,
    tables: Sequence[str],
) -> None:
    if parameter.annotation == Source:
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--data",
            dest="source",
            metavar="FOLDER",
            help="holds each table as NAME.parquet",
        )
        source_group.add_argument(
            "--table",
            dest="source",
            nargs="+",
            metavar=("NAME", "PATH"),
            action=_AddTable,
            const=tables,
            help="one table's paths, as csv=PATH or parquet=PATH unless their names tell",
        )
        return
    kwargs = dict(_OPTION_STYLES[parameter.annotation])
    if parameter.name in ("method", "methods"):
        kwargs["choices"] = JOIN_METHODS
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def build_parser(
    jobs: dict[str, Callable[..., DataFrame]], tables: Sequence[str] = _INCIDENT_TABLES
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter."""
    parser = argparse.ArgumentParser(prog="beatbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter, tables)
        run_group = subparser.add_argument_group("running")
        run_group.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine alone"
        )
        run_group.add_argument(
            "--output", metavar="PATH", help="write the result there as Parquet"
        )
        run_group.add_argument(
            "--rows", type=int, default=100, help="otherwise show so many rows"
        )
        run_group.add_argument(
            "--explain", action="store_true", help="print the result's plan too"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: dict[str, Callable[..., DataFrame]] | None = None,
    tables: Sequence[str] = _INCIDENT_TABLES,
) -> None:
    """Parse the arguments and run the selected job. ``jobs`` defaults to the incident jobs."""
    jobs = jobs or discover_jobs()
    options = vars(build_parser(jobs, tables).parse_args(argv))
    job_name = options.pop("job")
    cores, output, num_rows, explain = map(
        options.pop, ("local", "output", "rows", "explain")
    )
    spark = (
        get_local_session(cores)
        if cores
        else get_spark_submit_session(f"beatbook {job_name}")
    )
    result = jobs[job_name](spark, **options)
    if explain:
        result.explain("formatted")
    if output:
        result.write.parquet(output)
    else:
        result.show(num_rows, truncate=False)
