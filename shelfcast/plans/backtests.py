"""Jobs that backtest the plan's assumptions against the lag-mean baseline's historical errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEYS
from shelfcast.functions.accuracy import error_metrics
from shelfcast.operators.accuracy import add_lag_mean_errors
from shelfcast.operators.backtests import (
    calibrate_safety_factor,
    compute_horizon_errors,
    compute_lead_time_errors,
)
from shelfcast.operators.daily import deduplicate_by_series, is_valid_record
from shelfcast.operators.features import build_examples
from shelfcast.operators.holdout import history_end, time_split
from shelfcast.operators.sketches import estimate_error_quantiles
from shelfcast.sources.tables import HISTORY


def time_holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-series error metrics over the last 90 days.

    Unlike the positional holdout, this covers every active series.
    """
    is_holdout = F.col("held_out")
    metrics = error_metrics(F.when(is_holdout, F.col("error")))
    return (
        add_lag_mean_errors(time_split(HISTORY.read(spark, data_dir)))
        .groupBy(*SERIES_KEYS)
        .agg(F.count_if(~is_holdout).alias("n_earlier"), *metrics)
        .filter(F.col("n_rows") > 0)
    )


def horizon_error_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors by horizon, up to 90 days, with lags fixed at three past forecast origins."""
    history = HISTORY.read(spark, data_dir)
    return compute_horizon_errors(
        deduplicate_by_series(history), history_end(history.filter(is_valid_record()))
    )


def lead_time_safety_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-series safety stock from the square-root rule and from observed weekly error."""
    return compute_lead_time_errors(
        deduplicate_by_series(HISTORY.read(spark, data_dir))
    )


def safety_factor_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's coverage of recent errors and the safety factor needed to cover 95%."""
    return calibrate_safety_factor(
        add_lag_mean_errors(time_split(HISTORY.read(spark, data_dir)))
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's upper error quantiles, for sizing buffers without assuming normality."""
    return estimate_error_quantiles(
        add_lag_mean_errors(build_examples(HISTORY.read(spark, data_dir)))
    )
