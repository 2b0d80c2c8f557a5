"""Lightweight local forecasting models, fitted separately for each series."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import LAGS, SERIES_KEYS, lag_name
from shelfcast.functions.accuracy import rmse
from shelfcast.functions.numeric import EPSILON, sum_columns, snap_to_zero
from shelfcast.operators.batches import BatchResult, SeriesBatch, map_series
from shelfcast.operators.features import build_examples
from shelfcast.operators.joins import aggregate_after_join
from shelfcast.sources.scratch import materialize

ALPHAS = tuple(tenths / 10 for tenths in range(1, 10))

# A fit is near-exact if it leaves less than this fraction of the sales variance unexplained.
_NEAR_EXACT_FIT_THRESHOLD = 1e-3


def fit_smoothing(daily_df: DataFrame, alphas: Sequence[float] = ALPHAS) -> DataFrame:
    """Fit simple exponential smoothing to daily sales, selecting the best `alpha` per series.

    Ties are broken by the smallest alpha. Date gaps are ignored.
    """
    sorted_alphas = np.sort(alphas)

    def fit_batch(batch: SeriesBatch) -> BatchResult:
        n_days = np.diff(batch.starts, append=len(batch.sales))
        # Sort by descending length so the series still active at each step form a prefix.
        series_indices = np.argsort(-n_days)[: np.count_nonzero(n_days > 1)]
        n_days = n_days[series_indices]
        starts = batch.starts[series_indices]
        level = np.repeat(batch.sales[starts, None], len(sorted_alphas), axis=1)
        sse = np.zeros_like(level)
        for step in range(1, n_days.max(initial=0)):
            active = slice(np.count_nonzero(n_days > step))
            error = batch.sales[starts[active] + step, None] - level[active]
            level[active] += sorted_alphas * error
            sse[active] += error * error
        rmses = np.sqrt(sse / (n_days[:, None] - 1))
        best_alpha_idx = np.argmax(
            rmses <= rmses.min(axis=1, keepdims=True) + EPSILON, axis=1
        )
        best_fit_idx = np.arange(len(series_indices)), best_alpha_idx
        results = {
            "alpha": sorted_alphas[best_alpha_idx],
            "rmse": rmses[best_fit_idx],
            "forecast": level[best_fit_idx],
        }
        return series_indices, {"n_days": n_days, **results}

    return map_series(
        daily_df, fit_batch, "n_days bigint, alpha double, rmse double, forecast double"
    )


def fit_intermittent_demand(daily_df: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Fit Croston's method with the Syntetos-Boylan bias correction to each series with any sales.

    Demand size and the interval between sales, in observed days, are smoothed separately and only
    on days with sales. With a fixed `alpha`, the final smoothed value reduces to a weighted sum.
    """
    date_window = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_num = F.row_number().over(date_window)
    remaining_rows = F.count("*").over(full_window) - row_num
    weight = F.when(row_num == 1, 1.0).otherwise(alpha) * (1 - alpha) ** remaining_rows
    interval = F.col("_day") - F.lag("_day", 1, 0).over(date_window)
    return (
        daily_df.withColumn("_day", row_num)
        .filter(F.col("sales") > 0)
        .withColumns({"_weight": weight, "_wait": interval})
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("selling_days"),
            F.sum(F.col("_weight") * F.col("sales")).alias("sale_size"),
            F.sum(F.col("_weight") * F.col("_wait")).alias("sale_interval"),
        )
        .withColumn(
            "forecast", (1 - alpha / 2) * F.col("sale_size") / F.col("sale_interval")
        )
    )


def fit_lag_regression(
    history_df: DataFrame, lags: Sequence[int] = LAGS, penalty: float = 1.0
) -> DataFrame:
    """Fit a per-series ridge regression of sales on its lags, with an unpenalised intercept.

    The fit needs only means and covariances, which aggregate across tasks for a series of any
    length. `rmse` is derived from the same moments, except for near-exact fits, where rounding
    error would dominate it. Only those series need a second pass over the data.
    """
    weights = {f"weight_{lag}": lag_name(lag) for lag in lags}
    models_df = materialize(
        _fit_from_moments(build_examples(history_df, lags), weights, penalty)
    )
    near_exact_df = models_df.filter(F.col("rmse").isNull())
    if not near_exact_df.isEmpty():
        examples_df = build_examples(
            history_df.join(near_exact_df, list(SERIES_KEYS), "left_semi"), lags
        )
        residual = (
            F.col("sales")
            - F.col("intercept")
            - _weighted_sum(weights, weights.values())
        )
        rescored_df = aggregate_after_join(
            examples_df.join(near_exact_df, list(SERIES_KEYS)),
            SERIES_KEYS,
            *[F.first(name).alias(name) for name in ["n_rows", "intercept", *weights]],
            rmse(residual).alias("rmse"),
        )
        models_df = models_df.filter(F.col("rmse").isNotNull()).unionByName(rescored_df)
    float_cols = ["intercept", *weights, "rmse"]
    return models_df.withColumns(
        {name: snap_to_zero(F.col(name)) for name in float_cols}
    )


def _fit_from_moments(
    examples_df: DataFrame, weights: Mapping[str, str], penalty: float
) -> DataFrame:
    """Fit the models, with null `rmse` for near-exact fits. `weights` maps weight to feature columns."""
    columns = [*weights.values(), "sales"]
    cross_products = {
        (i, j): F.regr_sxy(columns[i], columns[j])
        for i, j in combinations_with_replacement(range(len(columns)), 2)
    }
    mean_cols, sxy_cols = (
        [f"_{prefix}_{name}" for name in columns] for prefix in ("mean", "with_sales")
    )
    moments_df = examples_df.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("n_rows"),
        *[F.avg(column).alias(name) for column, name in zip(columns, mean_cols)],
        *[
            cross_products[i, len(weights)].alias(name)
            for i, name in enumerate(sxy_cols)
        ],
        *[
            (sxy + penalty * (i == j)).alias(_cell_column_name(i, j))
            for (i, j), sxy in cross_products.items()
        ],
    )
    total_ss = F.col(sxy_cols[-1])
    residual_ss = (
        total_ss
        - _weighted_sum(weights, sxy_cols)
        - penalty * _weighted_sum(weights, weights)
    )
    fit_rmse = F.when(
        residual_ss >= _NEAR_EXACT_FIT_THRESHOLD * total_ss,
        F.sqrt(residual_ss / F.col("n_rows")),
    )
    intercept = F.col(mean_cols[-1]) - _weighted_sum(weights, mean_cols)
    return _solve_linear_systems(moments_df, list(weights)).select(
        *SERIES_KEYS,
        "n_rows",
        intercept.alias("intercept"),
        *weights,
        fit_rmse.alias("rmse"),
    )


def _weighted_sum(weight_cols: Iterable[str], value_cols: Iterable[str]) -> Column:
    return sum_columns(
        F.col(weight) * F.col(value) for weight, value in zip(weight_cols, value_cols)
    )


def _cell_column_name(row: int, column: int) -> str:
    return f"_cell_{row}_{column}"


def _solve_linear_systems(systems_df: DataFrame, unknowns: Sequence[str]) -> DataFrame:
    """Solve one positive definite system per row by Gaussian elimination.

    The `_cell_<i>_<j>` columns hold the upper triangle of the matrix, with the right-hand side last.
    """

    def cell(row: int, column: int) -> Column:
        return F.col(_cell_column_name(row, column))

    size = len(unknowns)
    for pivot in range(size - 1):
        systems_df = systems_df.withColumns(
            {
                _cell_column_name(i, j): cell(i, j)
                - cell(pivot, i) * cell(pivot, j) / cell(pivot, pivot)
                for i in range(pivot + 1, size)
                for j in range(i, size + 1)
            }
        )
    for i in reversed(range(size)):
        solved_terms = [-cell(i, j) * F.col(unknowns[j]) for j in range(i + 1, size)]
        systems_df = systems_df.withColumn(
            unknowns[i], sum_columns([cell(i, size), *solved_terms]) / cell(i, i)
        )
    return systems_df
