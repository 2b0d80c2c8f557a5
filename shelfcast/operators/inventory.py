"""Inventory levels, costs and submission rows derived from forecasts and their errors."""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import PLAN_METRIC_COLUMNS, REQUEST_COLUMNS
from shelfcast.functions import stock
from shelfcast.functions.normal import normal_quantile
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.ordering import limit_by_position
from shelfcast.settings import DEFAULTS, StockPolicy
from shelfcast.sources.scratch import rename_columns_by_position

log = logging.getLogger(__name__)

ITEM_POLICY_COLUMNS = (
    "service_level",
    "lead_time_days",
    "holding_rate",
    "stockout_rate",
)


def with_policy(df: DataFrame, policy: StockPolicy = DEFAULTS.policy) -> DataFrame:
    """Add each policy setting as a literal column."""
    return df.withColumns(
        {name: F.lit(value) for name, value in asdict(policy).items()}
    )


def with_item_policies(
    df: DataFrame, policies: DataFrame, defaults: StockPolicy = DEFAULTS.policy
) -> DataFrame:
    """Like `with_policy`, but per-item settings override the defaults when present and in range.

    An item that overrides the service level gets the exact safety factor for that level.
    """
    range_checks = {name: F.col(name) > 0 for name in ITEM_POLICY_COLUMNS}
    range_checks["service_level"] &= F.col("service_level") < 1
    overrides_df = policies.withColumns(
        {name: F.when(is_valid, F.col(name)) for name, is_valid in range_checks.items()}
    )
    overrides_df = overrides_df.withColumn("z", normal_quantile(F.col("service_level")))
    resolved_cols = {
        name: F.coalesce(name, F.lit(value)) for name, value in asdict(defaults).items()
    }
    return join_lookup(df, overrides_df, ["item"]).withColumns(resolved_cols)


def add_stock_and_costs(forecasts: DataFrame) -> DataFrame:
    """Add stock and cost columns. Requires `predicted_sales`, `rmse` and the policy columns."""
    forecast = F.col("predicted_sales")
    safety_stock = stock.safety_stock(
        F.col("rmse"), F.col("z"), F.col("lead_time_days")
    )
    inventory = stock.recommended_inventory(forecast, safety_stock)
    holding_cost = stock.holding_cost(inventory, F.col("holding_rate"))
    stockout_cost = stock.stockout_cost(forecast, inventory, F.col("stockout_rate"))
    return forecasts.withColumns(
        {
            "safety_stock": safety_stock,
            "recommended_inventory": inventory,
            "expected_holding_cost": holding_cost,
            "expected_stockout_cost": stockout_cost,
            "total_expected_cost": stock.total_cost(holding_cost, stockout_cost),
        }
    )


def select_plan_columns(plan: DataFrame) -> DataFrame:
    """Select the plan's output columns: the request columns and the six plan metrics."""
    return plan.select(*REQUEST_COLUMNS, *PLAN_METRIC_COLUMNS)


def build_stock_labels(
    plan: DataFrame, n_rows: int = DEFAULTS.submission_rows
) -> DataFrame:
    """Return the plan's first `n_rows` requests by `row_pos`, with recommended inventory as `label`."""
    label = F.col("recommended_inventory").alias("label")
    return limit_by_position(plan, n_rows).select("row_pos", "id", label)


def fill_template_labels(template: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Set each template row's `label` to the forecast with the same `row_pos`.

    Ids are never used as the join key. All other columns pass through, even one named `Label`, and
    `label` is added if it is missing.
    """
    # Spark resolves column names case-insensitively, so use positional aliases here.
    source_cols = {name: f"_{index}" for index, name in enumerate(template.columns)}
    labels_df = forecasts.select(
        F.col("row_pos").alias(source_cols["row_pos"]), "predicted_sales"
    )
    source_cols["label"] = "predicted_sales"
    joined_df = rename_columns_by_position(template).join(
        labels_df, source_cols["row_pos"], "left"
    )
    output_cols = sorted(source_cols, key=lambda name: name != "row_pos")
    return joined_df.select(
        [F.col(source_cols[name]).alias(name) for name in output_cols]
    )


def select_submission_columns(labelled_df: DataFrame) -> DataFrame:
    """Select `row_pos`, `id` and `label` from a labelled template, matching names case-sensitively."""
    output_cols = ("row_pos", "id", "label")
    return (
        rename_columns_by_position(labelled_df)
        .select([f"_{labelled_df.columns.index(n)}" for n in output_cols])
        .toDF(*output_cols)
    )


def check_template_length(n_template: int, n_requests: int) -> None:
    """Log a warning if the template and the requests have different row counts."""
    if n_template != n_requests:
        outcome = (
            "lines stay empty" if n_template > n_requests else "forecasts are left out"
        )
        log.warning(
            "the template has %d lines for %d requests; the last %d %s",
            n_template,
            n_requests,
            abs(n_template - n_requests),
            outcome,
        )
