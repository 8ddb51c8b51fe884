"""Every job by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cubewright.plans import cube_jobs, demography_jobs, fetch_jobs, panel_jobs, quality_jobs, report_jobs, response_jobs, serving_jobs
from cubewright.streaming import cube_stream, envelope_stream, panel_stream, report_stream, serving_stream

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    cube_jobs,
    demography_jobs,
    fetch_jobs,
    panel_jobs,
    quality_jobs,
    report_jobs,
    response_jobs,
    serving_jobs,
    cube_stream,
    envelope_stream,
    panel_stream,
    report_stream,
    serving_stream,
)
_HELPERS = {"panel_from_responses", "serving_from_messages", "read_serving_partitioned", "panel_with_all_columns"}


def jobs() -> dict[str, Job]:
    """Public job functions of the plans and streaming modules, by name."""
    found: dict[str, Job] = {}
    for module in _MODULES:
        for name in getattr(module, "__dict__", {}):
            fn = getattr(module, name)
            if (
                callable(fn)
                and not name.startswith(("_", "start_"))
                and getattr(fn, "__module__", None) == module.__name__
                and name not in _HELPERS
                and isinstance(fn, type(jobs))
            ):
                found[name] = fn
    return dict(sorted(found.items()))
