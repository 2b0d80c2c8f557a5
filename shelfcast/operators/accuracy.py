"""Per-series and overall forecast error metrics, computed from `y_true` and `y_pred` columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import LAGS, SERIES_KEYS
from shelfcast.functions.accuracy import error_metrics, lag_mean
from shelfcast.operators.quantiles import compute_medians

ERROR_METRICS = ("rmse", "mae")


def forecast_error() -> Column:
    """Return the residual, which is positive when sales exceed the forecast."""
    return F.col("y_true") - F.col("y_pred")


def score_with_lag_mean(examples: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Add actual sales as `y_true` and the baseline forecast as `y_pred`."""
    return examples.withColumns({"y_true": F.col("sales"), "y_pred": lag_mean(lags)})


def add_lag_mean_errors(examples: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Score with the baseline forecast and add its residual as `error`."""
    return score_with_lag_mean(examples, lags).withColumn("error", forecast_error())


def aggregate_errors(scored_df: DataFrame) -> DataFrame:
    """Return a single row with `n_rows`, `rmse` and `mae` over all scored rows."""
    return scored_df.agg(*error_metrics(forecast_error()))


def series_error_stats(scored_df: DataFrame) -> DataFrame:
    """Return `n_rows`, `rmse` and `mae` for each scored series."""
    return scored_df.groupBy(*SERIES_KEYS).agg(*error_metrics(forecast_error()))


def aggregate_series_errors(stats: DataFrame) -> DataFrame:
    """Derive the `aggregate_errors` metrics and `n_series` from per-series stats, without rescoring."""
    n_rows = F.col("n_rows")
    return stats.agg(
        F.coalesce(F.sum(n_rows), F.lit(0)).alias("n_rows"),
        F.count("*").alias("n_series"),
        F.sqrt(F.sum(n_rows * F.col("rmse") * F.col("rmse")) / F.sum(n_rows)).alias(
            "rmse"
        ),
        (F.sum(n_rows * F.col("mae")) / F.sum(n_rows)).alias("mae"),
    )


def compute_fallback_errors(stats: DataFrame) -> dict[str, float | None]:
    """Return the median errors of validated series, used as the fallback for unvalidated series."""
    return compute_medians(stats, ERROR_METRICS)


def fallback_columns(stats: DataFrame) -> dict[str, Column]:
    """Return `compute_fallback_errors` as the literal columns `fallback_rmse` and `fallback_mae`."""
    errors = compute_fallback_errors(stats)
    return {
        f"fallback_{name}": F.lit(errors[name]).cast("double") for name in ERROR_METRICS
    }


def join_error_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Left join each series' `n_errors`, `rmse` and `mae`; unmatched rows get nulls."""
    errors_df = stats.select(
        *SERIES_KEYS, F.col("n_rows").alias("n_errors"), *ERROR_METRICS
    )
    return df.join(errors_df, list(SERIES_KEYS), "left")


def fill_error_stats(df: DataFrame, fallback: Mapping[str, float | None]) -> DataFrame:
    """Fill null error metrics with the fallback values, and null `n_errors` with 0."""
    filled_cols = {
        name: F.coalesce(name, F.lit(fallback[name])) for name in ERROR_METRICS
    }
    return df.withColumns({**filled_cols, "n_errors": F.coalesce("n_errors", F.lit(0))})
