"""Streaming inference for forecast requests, using a prebuilt planner."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.columns import PLAN_METRIC_COLUMNS
from shelfcast.planner import Planner
from shelfcast.sources import folders
from shelfcast.sources.stored import AppendTable
from shelfcast.streaming.job import StreamJob

_PLAN_SCHEMA = ", ".join(
    ["row_seq bigint, id bigint, store bigint, item bigint, date date"]
    + [f"{name} double" for name in PLAN_METRIC_COLUMNS]
)


def stream_request_plans(
    requests_df: DataFrame, planner: Planner, job_dir: str
) -> StreamJob:
    """Append each request's forecast, stock and costs to a table. The forest is broadcast once."""
    table = AppendTable(
        requests_df.sparkSession, folders.join(job_dir, "plan"), _PLAN_SCHEMA
    )

    def apply_batch(batch_df: DataFrame, version: int) -> None:
        table.append(planner.plan(batch_df), version)

    return StreamJob(requests_df, apply_batch, job_dir, table)
