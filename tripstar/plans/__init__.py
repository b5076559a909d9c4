"""End-to-end jobs: each takes a Spark session and an input folder and returns a DataFrame.

``jobs_by_name`` lists every job under its name, for the command line and
for tests that check jobs against their reference SQL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def jobs_by_name() -> dict[str, Job]:
    from tripstar.plans import (
        analysis_jobs,
        code_list_jobs,
        exact_time_jobs,
        hourly_jobs,
        ingest_jobs,
        publish_jobs,
        raw_jobs,
        reload_jobs,
        retention_jobs,
        staging_jobs,
        streaming_jobs,
    )

    jobs: dict[str, Job] = {}
    modules = (raw_jobs, staging_jobs, hourly_jobs, exact_time_jobs, ingest_jobs, publish_jobs, code_list_jobs,
               streaming_jobs, retention_jobs, analysis_jobs, reload_jobs)
    for module in modules:
        for name in getattr(module, "__all__"):
            jobs[name] = getattr(module, name)
    return jobs
