"""Discover the library's jobs and the reference SQL that defines their expected output.

A job is a public function that takes ``(spark, data_dir)`` and returns a DataFrame; any further
parameters must have defaults. Matching functions in any module are discovered automatically.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

import cratelake

Job = Callable[..., DataFrame]


def find_jobs(package: ModuleType = cratelake) -> dict[str, Job]:
    """Return a package's jobs keyed by name, in module order.

    Subpackages with their own CLI entry point are not imported.
    """
    jobs = {}
    for module_info in pkgutil.iter_modules(package.__path__):
        if resources.files(package).joinpath(module_info.name, "__main__.py").is_file():
            continue
        module = importlib.import_module(f"{package.__name__}.{module_info.name}")
        for name, member in vars(module).items():
            if _is_job(member) and member.__module__ == module.__name__:
                jobs[name] = member
        if module_info.ispkg:
            jobs |= find_jobs(module)
    return jobs


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).partition("\n")[0]


def read_sql_definition(job: Job) -> str | None:
    """Read the DuckDB query in ``<job name>.sql`` next to the job's module.

    Returns ``None`` for jobs with no SQL equivalent. The query reads the input tables as views and
    shares no code with the job, so tests use it as an independent reference.
    """
    sql_file = resources.files(job.__module__) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"]
