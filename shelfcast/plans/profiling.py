"""Jobs that profile the sales history before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import profiling, sketches
from shelfcast.operators.daily import deduplicate_by_series
from shelfcast.sources.tables import HISTORY


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' date range, gaps, zero-sales days and summary statistics."""
    return profiling.profile_series(
        deduplicate_by_series(HISTORY.read(spark, data_dir))
    )


def demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify demand to flag series too intermittent or erratic for normal-error safety stock."""
    return profiling.classify_demand(
        deduplicate_by_series(HISTORY.read(spark, data_dir))
    )


def monthly_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per store, per item and chain-wide, with prior-year totals."""
    return profiling.compute_monthly_totals(
        deduplicate_by_series(HISTORY.read(spark, data_dir))
    )


def seasonal_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekday and month indices per item, showing what calendar features can explain."""
    return profiling.compute_seasonal_indices(
        deduplicate_by_series(HISTORY.read(spark, data_dir))
    )


def lag_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' autocorrelation at lags of 1 to 30 days, to validate the chosen lags."""
    return profiling.compute_autocorrelations(
        deduplicate_by_series(HISTORY.read(spark, data_dir))
    )


def sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' outlier days, which inflate its RMSE and safety stock."""
    return profiling.find_outlier_days(
        deduplicate_by_series(HISTORY.read(spark, data_dir))
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales quantiles per store and chain-wide, with a rank error of at most 0.1%."""
    return sketches.estimate_sales_quantiles(HISTORY.read(spark, data_dir))


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of series, stores and items with sales per period, to size a run."""
    return sketches.estimate_active_counts(HISTORY.read(spark, data_dir))
