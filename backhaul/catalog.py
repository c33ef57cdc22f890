"""Job discovery and reference SQL lookup."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

_JOB_PACKAGES = ("backhaul.plans", "backhaul.streaming")


def discover_jobs() -> dict[str, Callable]:
    """Return the job packages' public functions that take ``spark`` and ``data_dir`` first, keyed by name."""
    jobs = {}
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_job_signature
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs


def get_reference_sql(job: Callable) -> str | None:
    """Return a job's DuckDB reference query from the ``.sql`` file next to its module, or None if there is none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
