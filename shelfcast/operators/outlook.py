"""Forecast inputs for planning, aggregated from the sales history to one row per series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shelfcast.columns import LAGS, SERIES_KEYS, lag_names
from shelfcast.operators.accuracy import (
    ERROR_METRICS,
    join_error_stats,
    compute_fallback_errors,
    fill_error_stats,
)
from shelfcast.operators.baseline import summarise_series
from shelfcast.operators.features import SeriesTails, join_history_lags
from shelfcast.operators.quantiles import global_median
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import materialize


@dataclass(frozen=True)
class ForecastInputs:
    """The latest lags and forecast error statistics per series, with fallbacks for missing values.

    Lags and errors share one materialized table, so the much larger requests table is joined once.
    """

    series: DataFrame
    median_sales: float | None
    fallback: Mapping[str, float | None]
    lags: Sequence[int] = LAGS

    def describe(self, requests_df: DataFrame) -> DataFrame:
        """Add the lags, `n_errors`, `rmse` and `mae` to any DataFrame with store and item columns."""
        enriched_df = join_history_lags(
            requests_df, self.series, self.median_sales, self.lags
        )
        return fill_error_stats(enriched_df, self.fallback)

    def extended(self, per_series_df: DataFrame) -> ForecastInputs:
        """Return a copy with extra per-series columns, which `describe` adds in the same join."""
        return replace(
            self,
            series=materialize(
                self.series.join(per_series_df, list(SERIES_KEYS), "left")
            ),
        )


def build_forecast_inputs(
    series_tails: SeriesTails, error_stats_df: DataFrame
) -> ForecastInputs:
    """Combine the latest lags of each series with a forecast's per-series error statistics."""
    series_df = materialize(join_error_stats(series_tails.tails, error_stats_df))
    return ForecastInputs(
        series_df,
        series_tails.median,
        compute_fallback_errors(series_df),
        series_tails.lags,
    )


def build_baseline_inputs(
    history_df: DataFrame, train_fraction: float, lags: Sequence[int]
) -> ForecastInputs:
    """Build the inputs for the lag-mean baseline, computing its errors and lags in a single pass."""
    columns = [*SERIES_KEYS, *lag_names(lags), "n_errors", *ERROR_METRICS]
    series_df, median = run_concurrently(
        history_df.sparkSession,
        lambda: materialize(
            summarise_series(history_df, train_fraction, lags).select(columns)
        ),
        lambda: global_median(history_df),
    )
    return ForecastInputs(series_df, median, compute_fallback_errors(series_df), lags)
