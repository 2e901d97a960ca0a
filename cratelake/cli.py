"""Command-line interface: ``python -m cratelake refresh | run | jobs``."""

import argparse
import inspect
import logging
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from types import ModuleType

from pyspark.errors import AnalysisException

import cratelake
from cratelake.errors import (
    FormatUnavailableError,
    LayerError,
    ReadError,
    summarize_error,
)
from cratelake.jobs import Job, find_jobs, get_job_summary
from cratelake.plans.gold import OPENING_STOCK
from cratelake.plans.lake import Lake
from cratelake.plans.refresh import LAYERS, refresh
from cratelake.session import build_session
from cratelake.sources.arguments import require_text
from cratelake.sources.writers import write_files

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, package: ModuleType = cratelake) -> int:
    """Run a CLI command using the jobs in ``package`` and return its exit code."""
    options = _build_parser(package).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cratelake").setLevel(logging.INFO)
    try:
        options.command(options)
    except LayerError as error:
        logger.error("Once the cause is fixed, restart with --first %s", error.layer)
        return 1
    except (ValueError, ReadError, FormatUnavailableError, AnalysisException) as error:
        logger.error("%s", summarize_error(error))
        return 1
    return 0


def _build_parser(package: ModuleType) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=package.__name__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    commands = parser.add_subparsers(required=True)

    refresh_parser = commands.add_parser(
        "refresh", help="rebuild the layers from the raw JSON folders"
    )
    refresh_parser.set_defaults(command=_refresh)
    refresh_parser.add_argument(
        "root", help="the folder or URI that holds raw, bronze, silver and gold"
    )
    refresh_parser.add_argument(
        "--first", choices=LAYERS, default="bronze", help="the layer to start at"
    )
    refresh_parser.add_argument(
        "--last", choices=LAYERS, default="gold", help="the layer to stop after"
    )
    refresh_parser.add_argument(
        "--stock", type=int, default=OPENING_STOCK, help="each package's stock"
    )
    add_table_arg = partial(refresh_parser.add_argument, action="append", default=[])
    add_table_arg(
        "--location", type=_assignment, metavar="LAYER.TABLE=PATH", help="move a table"
    )
    add_table_arg(
        "--format", type=_assignment, metavar="LAYER.TABLE=FORMAT", help="such as delta"
    )
    add_table_arg(
        "--option",
        type=_assignment,
        metavar="LAYER.TABLE.OPTION=VALUE",
        help="for Spark",
    )
    add_table_arg(
        "--partition",
        type=_assignment,
        metavar="LAYER.TABLE=COLUMNS",
        help="such as a,b",
    )
    add_table_arg(
        "--atomic", metavar="LAYER.TABLE", help="replace a table all or nothing"
    )

    jobs = find_jobs(package)
    commands.add_parser("jobs", help="list the jobs").set_defaults(
        command=_list_jobs, jobs=jobs
    )

    run_parser = commands.add_parser("run", help="run one job on a data folder")
    job_commands = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        job_parser = job_commands.add_parser(name, description=inspect.getdoc(job))
        job_parser.set_defaults(command=_run, job=job)
        job_parser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        job_parser.add_argument(
            "--save", help="a new folder for the result, instead of a preview"
        )
        for param in _get_job_parameters(job):
            default = param.default
            job_parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=str if default is None else type(default),
                default=default,
                help=None if default is None else f"default: {default}",
            )
    return parser


def _refresh(options: argparse.Namespace) -> None:
    table_options = defaultdict(dict)
    for key, value in options.option:
        layer, _, rest = key.partition(".")
        table, _, option = rest.partition(".")
        table_options[f"{layer}.{table}"][require_text(option, "option name")] = value
    lake = Lake(
        options.root,
        locations=dict(options.location),
        formats=dict(options.format),
        options=dict(table_options),
        partitions={table: columns.split(",") for table, columns in options.partition},
        atomic=options.atomic,
    )
    refresh(
        build_session(options.master), lake, options.first, options.last, options.stock
    )


def _run(options: argparse.Namespace) -> None:
    job_kwargs = {
        param.name: getattr(options, param.name)
        for param in _get_job_parameters(options.job)
    }
    result = options.job(build_session(options.master), options.data_dir, **job_kwargs)
    if options.save:
        write_files(result, options.save, mode="error")
    else:
        result.show()


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in options.jobs.items():
        print(f"{name:34} {get_job_summary(job)}")


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading ``spark`` and ``data_dir``."""
    return list(inspect.signature(job).parameters.values())[2:]


def _assignment(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected LAYER.TABLE=VALUE, not {text!r}")
    return key, value
