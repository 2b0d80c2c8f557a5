"""The lag-mean baseline forecast and the error metrics used to evaluate all forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.columns import LAGS, lag_names
from shelfcast.functions.numeric import sum_columns


def row_mean(columns: Sequence[Column]) -> Column:
    """Return the row-wise mean of the columns, or null if any of them is null."""
    return sum_columns(columns) / len(columns)


def lag_mean(lags: Sequence[int] = LAGS) -> Column:
    """Return the baseline forecast: the unweighted mean of a row's lag columns."""
    return row_mean([F.col(name) for name in lag_names(lags)])


def rmse(error: Column) -> Column:
    """Aggregate errors into the root mean squared error (divisor n, not mean-centred)."""
    return F.sqrt(F.avg(error * error))


def mae(error: Column) -> Column:
    """Aggregate errors into the mean absolute error."""
    return F.avg(F.abs(error))


def error_metrics(error: Column, count_col: str = "n_rows") -> list[Column]:
    """Return aggregate expressions for the non-null error count, `rmse` and `mae`."""
    return [
        F.count(error).alias(count_col),
        rmse(error).alias("rmse"),
        mae(error).alias("mae"),
    ]
