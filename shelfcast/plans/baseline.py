"""Jobs that plan with the lag-mean baseline, an untrained benchmark for evaluating models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEYS
from shelfcast.operators.accuracy import (
    ERROR_METRICS,
    fallback_columns,
    aggregate_series_errors,
)
from shelfcast.operators.inventory import (
    check_template_length,
    fill_template_labels,
    select_plan_columns,
)
from shelfcast.operators.joins import union_with_label
from shelfcast.operators.ordering import number_rows
from shelfcast.planner import build_baseline_planner, compute_baseline_stats
from shelfcast.session import run_concurrently
from shelfcast.sources import csv_files
from shelfcast.sources.scratch import materialize, new_scratch_path
from shelfcast.sources.tables import HISTORY, REQUESTS, TEMPLATE


def baseline_series_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's RMSE and MAE for each series in the positional holdout."""
    return compute_baseline_stats(HISTORY.read(spark, data_dir))


def baseline_holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's overall holdout error and the fallback for series not held out."""
    stats = materialize(compute_baseline_stats(HISTORY.read(spark, data_dir)))
    return aggregate_series_errors(stats).withColumns(fallback_columns(stats))


def request_safety_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its per-series or fallback error metrics and its safety stock."""
    plan = build_baseline_planner(HISTORY.read(spark, data_dir)).plan(
        REQUESTS.read(spark, data_dir)
    )
    has_series_errors = (F.col("n_errors") > 0).alias("own_errors")
    return plan.select(
        "row_seq", "id", *SERIES_KEYS, has_series_errors, *ERROR_METRICS, "safety_stock"
    )


def baseline_inventory_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the inventory plan and its costs for every request, in request order."""
    plan = build_baseline_planner(HISTORY.read(spark, data_dir)).plan(
        REQUESTS.read(spark, data_dir)
    )
    csv_files.write_inventory_plan(
        plan, output_dir or new_scratch_path(spark, "output")
    )
    return select_plan_columns(plan)


def baseline_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the forecast and stock submissions, then read both back and return their rows."""
    output_dir = output_dir or new_scratch_path(spark, "output")
    requests, template, planner = run_concurrently(
        spark,
        lambda: number_rows(REQUESTS.read(spark, data_dir), ["row_seq"]),
        lambda: number_rows(TEMPLATE.read(spark, data_dir), ["row_seq"]),
        lambda: build_baseline_planner(HISTORY.read(spark, data_dir)),
    )
    check_template_length(template.n_numbered, requests.n_numbered)
    plan = planner.plan(requests.rows)
    filled_template = fill_template_labels(template.rows.drop("row_seq"), plan)

    def read_submission(path: str) -> DataFrame:
        rows = csv_files.scan_typed(
            spark, path, {"id": "bigint", "label": "double"}
        ).rows
        return rows.select("row_pos", "id", "label")

    forecasts, stock = run_concurrently(
        spark,
        lambda: read_submission(
            csv_files.write_submission(filled_template, output_dir)
        ),
        lambda: read_submission(csv_files.write_stock_submission(plan, output_dir)),
    )
    return union_with_label(
        {csv_files.SUBMISSION: forecasts, csv_files.STOCK_SUBMISSION: stock}, "output"
    )
