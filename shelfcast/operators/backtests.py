"""Backtests of the safety stock assumptions, using the lag-mean forecast's historical errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import LAGS, SERIES_KEYS
from shelfcast.functions.accuracy import error_metrics, lag_mean, row_mean, rmse
from shelfcast.functions.numeric import EPSILON, sum_columns
from shelfcast.functions.stock import safety_stock
from shelfcast.operators.daily import series_date_window, lags_by_row, sales_days_ago
from shelfcast.operators.quantiles import discrete_quantile, cumulative_value_counts
from shelfcast.settings import DEFAULTS, HORIZON_DAYS, StockPolicy
from shelfcast.sources.scratch import materialize


def compute_horizon_errors(
    daily_df: DataFrame,
    end_date: Column,
    n_origins: int = 3,
    horizon: int = HORIZON_DAYS,
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Compute error metrics by origin and days ahead for a forecast held fixed from its origin.

    Origins are one horizon apart, so each day is evaluated against only one origin, and the lags
    of a series' first day after an origin contain only data available at that origin.
    """
    periods_back = (F.floor(F.datediff(end_date, "date") / horizon) + 1).cast("int")
    origin_window = Window.partitionBy(*SERIES_KEYS, "origin").orderBy("date")
    return (
        lags_by_row(daily_df, lags)
        .filter(periods_back <= n_origins)
        .withColumn("origin", F.date_sub(end_date, periods_back * horizon))
        .withColumn(
            "error", F.col("sales") - F.first(lag_mean(lags)).over(origin_window)
        )
        .filter(F.col("error").isNotNull())
        .groupBy("origin", F.datediff("date", "origin").alias("horizon_days"))
        .agg(*error_metrics(F.col("error"), "n_series"))
    )


def compute_lead_time_errors(
    daily_df: DataFrame,
    policy: StockPolicy = DEFAULTS.policy,
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Compute each series' one-day and lead-time RMSE, and the safety stock implied by each.

    Only days with complete lags and no gaps in the following lead time are used as origins.
    """
    lead_time = policy.lead_time_days
    future_sales = [
        F.lead("sales", step).over(series_date_window())
        for step in range(1, lead_time + 1)
    ]
    lagged_sales = [
        sales_days_ago(lag - 1) if lag > 1 else F.col("sales") for lag in lags
    ]
    origins_df = daily_df.select(
        *SERIES_KEYS,
        row_mean(lagged_sales).alias("forecast"),
        future_sales[0].alias("next_day"),
        sum_columns(future_sales).alias("lead_total"),
        F.datediff(F.lead("date", lead_time).over(series_date_window()), "date").alias(
            "span"
        ),
    ).filter(F.col("forecast").isNotNull() & (F.col("span") == lead_time))
    errors_df = origins_df.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("n_origins"),
        rmse(F.col("next_day") - F.col("forecast")).alias("daily_rmse"),
        rmse(F.col("lead_total") - lead_time * F.col("forecast")).alias("lead_rmse"),
    )
    return errors_df.withColumns(
        {
            "rule_safety_stock": safety_stock(F.col("daily_rmse"), policy.z, lead_time),
            "measured_safety_stock": policy.z * F.col("lead_rmse"),
        }
    )


def calibrate_safety_factor(
    errors_df: DataFrame, policy: StockPolicy = DEFAULTS.policy
) -> DataFrame:
    """Compute each store's holdout error coverage and the safety factor its service level needs.

    Each `held_out` error is scaled by the RMSE of its series before the holdout.
    """
    # A single pass aggregates earlier errors to one row per series and keeps each holdout row.
    is_holdout = F.col("held_out")
    aggregated_df = materialize(
        errors_df.groupBy(
            *SERIES_KEYS,
            "held_out",
            F.when(is_holdout, F.col("row_seq")).alias("_line"),
        ).agg(rmse(F.col("error")).alias("scale"), F.max("error").alias("error"))
    )
    scales_df = aggregated_df.filter(~is_holdout & (F.col("scale") >= EPSILON)).select(
        *SERIES_KEYS, "scale"
    )
    scores_df = (
        aggregated_df.filter(is_holdout)
        .drop("scale")
        .join(scales_df, list(SERIES_KEYS))
        .select("store", F.try_divide("error", "scale").alias("score"))
    )
    n_covered = F.sum(F.when(F.col("score") <= policy.z, F.col("n")).otherwise(0))
    return (
        cumulative_value_counts(scores_df, ["store"], "score")
        .groupBy("store")
        .agg(
            F.sum("n").alias("n_scores"),
            (n_covered / F.sum("n")).alias("covered_share"),
            discrete_quantile("score", policy.service_level).alias("calibrated_z"),
        )
    )
