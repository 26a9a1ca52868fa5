"""The runnable jobs by name, for the command line and for callers that pick jobs at run time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import io_jobs, kv_jobs, ml_jobs, people_jobs, sales_jobs, stream_jobs, text_jobs, udf_jobs

Job = Callable[[SparkSession, str], DataFrame]


def _collect(*modules) -> dict[str, Job]:
    found: dict[str, Job] = {}
    for module in modules:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found


def all_jobs() -> dict[str, Job]:
    """Every job that takes (session, data folder) and returns a DataFrame."""
    return _collect(text_jobs, kv_jobs, people_jobs, sales_jobs, io_jobs, udf_jobs, ml_jobs, stream_jobs)
