"""Per-series inputs for the lag-mean forecast, computed in a single shuffle of the history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import LAGS, SERIES_KEYS, lag_name, lag_names
from shelfcast.functions.accuracy import lag_mean
from shelfcast.operators.holdout import compute_training_size
from shelfcast.operators.ordering import compute_run_offsets
from shelfcast.operators.series import CHUNK_ROWS, compute_series_lags
from shelfcast.settings import DEFAULTS
from shelfcast.sources.scratch import materialize

_RUN_KEYS = (*SERIES_KEYS, "_run")
_ERROR_SUM_COLUMNS = ("n_errors", "_squares", "_sizes")


def summarise_series(
    history: DataFrame,
    train_fraction: float = DEFAULTS.train_fraction,
    lags: Sequence[int] = LAGS,
    run_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return one row per series with its latest lags, row counts and positional holdout errors.

    `n_lagged` counts rows with complete lags, `n_examples` those that also have a date and sales,
    and `n_errors` the held-out examples, on which the lag mean's `rmse` and `mae` are computed.

    The holdout matches `holdout.positional_split`, but individual rows are not globally numbered or
    materialized. Errors are pre-aggregated per run (a chunk of up to `run_rows` consecutive rows of
    a series), and only the run containing the split point is read again.
    """
    lagged_df = compute_series_lags(
        history, sorted({*lags, *[lag - 1 for lag in lags]})
    ).withColumns(
        {
            "_run": F.floor(F.col("series_row") / run_rows),
            "_error": F.when(
                F.col("date").isNotNull(), F.col("sales") - lag_mean(lags)
            ),
        }
    )
    next_lags = [
        F.max_by(lag_name(lag - 1), "series_row").alias(lag_name(lag)) for lag in lags
    ]
    counts = [
        F.count(lag_mean(lags)).alias("n_lagged"),
        F.count("_error").alias("n_examples"),
    ]
    runs_df = materialize(
        lagged_df.groupBy(*_RUN_KEYS).agg(*next_lags, *counts, *_error_sum_exprs())
    )

    totals_df = runs_df.drop(*_ERROR_SUM_COLUMNS).unionByName(
        _aggregate_holdout_errors(lagged_df, runs_df, train_fraction),
        allowMissingColumns=True,
    )
    n_errors = F.sum("n_errors")
    return totals_df.groupBy(*SERIES_KEYS).agg(
        *[F.max_by(name, "_run").alias(name) for name in lag_names(lags)],
        F.sum("n_lagged").alias("n_lagged"),
        F.sum("n_examples").alias("n_examples"),
        F.coalesce(n_errors, F.lit(0)).alias("n_errors"),
        F.sqrt(F.try_divide(F.sum("_squares"), n_errors)).alias("rmse"),
        F.try_divide(F.sum("_sizes"), n_errors).alias("mae"),
    )


def _error_sum_exprs() -> list[Column]:
    error = F.col("_error")
    sums = F.count(error), F.sum(error * error), F.sum(F.abs(error))
    return [expr.alias(name) for expr, name in zip(sums, _ERROR_SUM_COLUMNS)]


def _aggregate_holdout_errors(
    lagged_df: DataFrame, runs_df: DataFrame, train_fraction: float
) -> DataFrame:
    """Return error sums for runs after the split point and the held-out tail of the boundary run."""
    offsets_df, n_examples, _ = compute_run_offsets(
        runs_df.select(*_RUN_KEYS, "n_examples"), _RUN_KEYS, "n_examples"
    )
    n_train = compute_training_size(n_examples, train_fraction)
    n_past_split = (F.col("row_pos") + F.col("n_examples") - n_train).alias("overhang")
    contains_split = (F.col("row_pos") <= n_train) & (n_past_split > 0)
    boundary_run = (
        offsets_df.filter(contains_split).select(*_RUN_KEYS, n_past_split).first()
    )
    if boundary_run is None:
        return runs_df.select(*SERIES_KEYS, *_ERROR_SUM_COLUMNS).limit(0)

    boundary_key = [
        F.lit(boundary_run[name]).cast("bigint").alias(name) for name in _RUN_KEYS
    ]
    holdout_runs_df = runs_df.filter(
        F.struct(*_RUN_KEYS) > F.struct(*boundary_key)
    ).select(*SERIES_KEYS, *_ERROR_SUM_COLUMNS)
    for name in _RUN_KEYS:
        lagged_df = lagged_df.filter(F.col(name) == boundary_run[name])
    latest_first_window = Window.partitionBy(*_RUN_KEYS).orderBy(
        F.col("series_row").desc()
    )
    boundary_tail_df = (
        lagged_df.filter(F.col("_error").isNotNull())
        .withColumn("_age", F.row_number().over(latest_first_window))
        .filter(F.col("_age") <= boundary_run.overhang)
    )
    return holdout_runs_df.unionByName(
        boundary_tail_df.groupBy(*SERIES_KEYS).agg(*_error_sum_exprs())
    )
