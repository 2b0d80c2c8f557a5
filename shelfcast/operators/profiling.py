"""Profiling of daily sales: date coverage, seasonality, autocorrelation and outliers.

Inputs must have one row per store, item and day, as returned by `daily.deduplicate_daily_sales`.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import DAILY_KEYS, SERIES_KEYS
from shelfcast.functions.numeric import EPSILON, snap_to_zero
from shelfcast.operators.batches import BatchResult, SeriesBatch, map_series
from shelfcast.operators.daily import preceding_gap_days
from shelfcast.operators.features import add_calendar_features

_MIN_PAIRS = 3

# Thresholds for the average demand interval (ADI) and the squared coefficient of variation (CV2) of
# demand size, from Syntetos, Boylan and Croston, "On the categorization of demand patterns", 2005.
_ADI_THRESHOLD = 1.32
_CV2_THRESHOLD = 0.49


def profile_series(daily_df: DataFrame) -> DataFrame:
    """Return the date range, gaps, zero-sales days and summary statistics of each series."""
    return (
        daily_df.withColumn("_skipped", preceding_gap_days().cast("bigint"))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("n_days"),
            F.sum("_skipped").alias("missing_days"),
            F.max("_skipped").alias("longest_gap"),
            F.count_if(F.col("sales") == 0).alias("zero_days"),
            F.sum("sales").alias("total_sales"),
            F.avg("sales").alias("mean_sales"),
            F.stddev_pop("sales").alias("sd_sales"),
            F.median("sales").alias("median_sales"),
        )
    )


def classify_demand(daily_df: DataFrame) -> DataFrame:
    """Classify each series' demand `pattern` by average demand interval and size variability."""
    demand_size = F.when(F.col("sales") > 0, F.col("sales"))
    stats_df = daily_df.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("n_days"),
        F.count(demand_size).alias("selling_days"),
        F.try_divide(F.count("*"), F.count(demand_size)).alias("mean_interval"),
        F.try_divide(F.var_pop(demand_size), F.avg(demand_size) ** 2).alias(
            "size_variation"
        ),
    )
    is_high_adi = F.col("mean_interval") > _ADI_THRESHOLD
    is_high_cv2 = F.col("size_variation") > _CV2_THRESHOLD + EPSILON
    pattern = (
        F.when(F.col("selling_days") == 0, "dormant")
        .when(is_high_adi & is_high_cv2, "lumpy")
        .when(is_high_adi, "intermittent")
        .when(is_high_cv2, "erratic")
        .otherwise("smooth")
    )
    return stats_df.withColumn("pattern", pattern)


def compute_monthly_totals(daily_df: DataFrame) -> DataFrame:
    """Aggregate monthly sales at store, item and chain level, with the prior-year totals."""
    level = (
        F.when(F.grouping("store") == 0, "store")
        .when(F.grouping("item") == 0, "item")
        .otherwise("chain")
    )
    totals_df = (
        daily_df.withColumn("month", F.trunc("date", "month"))
        .groupingSets(
            [["store", "month"], ["item", "month"], ["month"]], *SERIES_KEYS, "month"
        )
        .agg(
            level.alias("level"),
            F.count("*").alias("n_rows"),
            F.sum("sales").alias("total_sales"),
        )
    )
    month_index = 12 * F.year("month") + F.month("month")
    prior_year_window = (
        Window.partitionBy(*SERIES_KEYS).orderBy(month_index).rangeBetween(-12, -12)
    )
    prior_year_sales = (
        F.first("total_sales").over(prior_year_window).alias("previous_year_sales")
    )
    return totals_df.select(
        "level", *SERIES_KEYS, "month", "n_rows", "total_sales", prior_year_sales
    )


def compute_seasonal_indices(daily_df: DataFrame) -> DataFrame:
    """Compute each item's mean sales by weekday and by month, and their ratio to its overall mean."""
    period_totals_df = (
        add_calendar_features(daily_df)
        .groupingSets(
            [["item", "weekday"], ["item", "month"]], "item", "weekday", "month"
        )
        .agg(F.count("*").alias("n_rows"), F.sum("sales").alias("_total"))
        .withColumn(
            "season", F.when(F.col("month").isNull(), "weekday").otherwise("month")
        )
    )
    season_window = Window.partitionBy("item", "season")
    period_mean = F.col("_total") / F.col("n_rows")
    item_mean = F.sum("_total").over(season_window) / F.sum("n_rows").over(
        season_window
    )
    return period_totals_df.select(
        "item",
        "season",
        F.coalesce("weekday", "month").alias("slot"),
        "n_rows",
        period_mean.alias("mean_sales"),
        F.try_divide(period_mean, item_mean).alias("seasonal_index"),
    )


def compute_autocorrelations(daily_df: DataFrame, max_lag: int = 30) -> DataFrame:
    """Compute each series' autocorrelation at lags of 1 to `max_lag` calendar days.

    The correlation is null if there are too few pairs or either variable is constant. Pairs are
    looked up in a date-indexed array rather than exploded into rows, which would multiply the row
    count by the number of lags.
    """

    def correlate_batch(batch: SeriesBatch) -> BatchResult:
        # Pad date gaps and series boundaries only as far as the maximum lag can reach.
        steps = np.minimum(np.diff(batch.day_number, prepend=0), max_lag + 1)
        steps[batch.starts] = max_lag + 1
        positions = np.cumsum(steps)
        padded_sales = np.full(positions[-1] + 1, np.nan)
        padded_sales[positions] = batch.sales
        n_pairs = np.zeros((len(batch.starts), max_lag + 1), np.int64)
        correlation = np.zeros(n_pairs.shape)
        for lag in range(1, max_lag + 1):
            lagged_sales = padded_sales.take(positions - lag)
            has_pair = ~np.isnan(lagged_sales)
            pair_counts = n_pairs[:, lag] = np.add.reduceat(has_pair, batch.starts)
            pairs = np.array([batch.sales[has_pair], lagged_sales[has_pair]])
            correlation[pair_counts > 0, lag] = _pearson(
                pairs, pair_counts[pair_counts > 0]
            )
        series_indices, lags = nonzero_idx = np.nonzero(n_pairs)
        results = {
            "n_pairs": n_pairs[nonzero_idx],
            "correlation": correlation[nonzero_idx],
        }
        return series_indices, {"lag_days": lags.astype(np.int32), **results}

    correlations_df = map_series(
        daily_df, correlate_batch, "lag_days int, n_pairs bigint, correlation double"
    )
    has_min_pairs = F.col("n_pairs") >= _MIN_PAIRS
    return correlations_df.withColumn(
        "correlation", F.when(has_min_pairs, snap_to_zero(F.col("correlation")))
    )


def _pearson(pairs: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Return the Pearson correlation per contiguous group of pairs; NaN if a variable is constant."""
    starts = np.cumsum(group_sizes) - group_sizes
    # Subtract the first value so a constant variable is exactly 0, however its mean is rounded.
    pairs = pairs - pairs[:, starts].repeat(group_sizes, axis=1)
    pairs -= (np.add.reduceat(pairs, starts, axis=1) / group_sizes).repeat(
        group_sizes, axis=1
    )
    norm_product = np.sqrt(np.add.reduceat(pairs * pairs, starts, axis=1)).prod(axis=0)
    dot_product = np.add.reduceat(pairs[0] * pairs[1], starts)
    return (dot_product / np.where(norm_product > 0, norm_product, np.nan)).clip(-1, 1)


def find_outlier_days(daily_df: DataFrame, mad_threshold: float = 6.0) -> DataFrame:
    """Return the days more than `mad_threshold` median absolute deviations from the series median."""
    series_window = Window.partitionBy(*SERIES_KEYS)
    residual = F.col("sales") - F.col("median_sales")
    mad = F.col("deviation")
    return (
        daily_df.withColumn("median_sales", F.median("sales").over(series_window))
        .withColumn("deviation", F.median(F.abs(residual)).over(series_window))
        .filter((mad > 0) & (F.abs(residual) > mad_threshold * mad))
        .select(
            *DAILY_KEYS,
            "sales",
            "median_sales",
            "deviation",
            (residual / mad).alias("score"),
        )
    )
