"""The job registry. A job is a public function whose first parameters are `spark` and `data_dir`.

`data_dir` holds the raw tables. A job that writes tables also takes a `lake`, which defaults to
a new lakehouse in scratch space.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "plans",
    "bronze",
    "quality",
    "silver",
    "changes",
    "gold",
    "audit",
    "analytics",
    "streaming",
    "learning",
)


@cache
def all_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name, in package order."""
    return {
        name: function
        for module in _job_modules()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def expected_sql(job: Job, query_name: str | None = None) -> str | None:
    """Return the reference DuckDB SQL for the job's default output, or None if there is none.

    `query_name` selects another query instead, for part of the output or for evaluation metrics.
    """
    sql_path = (
        Path(inspect.getfile(job)).parent
        / "expected"
        / f"{query_name or job.__name__}.sql"
    )
    return sql_path.read_text("utf-8") if sql_path.is_file() else None


def _job_modules() -> Iterator[ModuleType]:
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module in pkgutil.iter_modules(package.__path__):
            yield importlib.import_module(f"{package.__name__}.{module.name}")
