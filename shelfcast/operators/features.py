"""Feature engineering for history rows and forecast requests."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    CALENDAR_COLUMNS,
    DAILY_KEYS,
    LAGS,
    SERIES_KEYS,
    feature_names,
    lag_name,
    lag_names,
)
from shelfcast.functions.calendar import calendar_parts
from shelfcast.functions.numeric import sum_columns, all_not_null
from shelfcast.operators.joins import join_as_of, keep_latest
from shelfcast.operators.quantiles import global_median
from shelfcast.operators.series import (
    count_series_rows,
    get_tail_lags,
    compute_series_lags,
)
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import materialize


class SeriesTails(NamedTuple):
    """The latest lags of each series, and the median used to impute missing lags."""

    tails: DataFrame
    median: float | None
    lags: Sequence[int]


def add_calendar_features(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add year, month, day of the month and weekday (Monday is 0)."""
    return df.withColumns(calendar_parts(F.col(date_col)))


def drop_incomplete_lags(lagged_df: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Drop rows with a null lag: the first rows of each series and those whose lagged sales are null."""
    return lagged_df.filter(all_not_null(lag_names(lags)))


def is_invalid_example() -> Column:
    """Return whether date or sales is null, making a row unusable for training even with all lags."""
    return ~all_not_null(["date", "sales"])


def build_examples(history: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Add lag and calendar features to the history, keeping rows with sales and all features."""
    lagged_df = drop_incomplete_lags(
        compute_series_lags(history, lags).drop("series_row"), lags
    )
    return add_calendar_features(lagged_df.filter(~is_invalid_example()))


def select_features(df: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Select the feature columns in model order, followed by `sales` if present."""
    target_cols = ["sales"] if "sales" in df.columns else []
    return df.select(*feature_names(lags), *target_cols)


def locality_sort_key(df: DataFrame, features: Sequence[str]) -> Column:
    """Return a nearly unique sort key that clusters rows with similar expected sales.

    From the most significant bits down, it packs the weekday, a Z-order of the first three log-scaled
    lags, a series hash and a row hash. Spark sorts a single number much faster than several columns.
    """
    lag_cols = [
        name for name in features if name not in (*SERIES_KEYS, *CALENDAR_COLUMNS)
    ][:3]
    # Lookup table spacing each bucket's bits three positions apart. Spark constant-folds the array.
    interleave_json = json.dumps([int(f"{bucket:b}", 8) for bucket in range(1024)])
    sort_key = (
        F.col("weekday").cast("bigint") * (1 << 60)
        if "weekday" in features
        else F.lit(0)
    )
    for i, name in enumerate(lag_cols):
        bucket = F.least(64 * F.log1p(F.greatest(name, F.lit(0))), F.lit(1023)).cast(
            "int"
        )
        sort_key += F.shiftleft(
            F.from_json(F.lit(interleave_json), "array<bigint>")[bucket], 32 - i
        )
    series_cols = [name for name in SERIES_KEYS if name in features] or features
    row_cols = ["row_seq"] if "row_seq" in df.columns else features
    series_hash, row_hash = (
        F.pmod(F.xxhash64(*names), F.lit(1 << 15)) for names in (series_cols, row_cols)
    )
    return sort_key + F.shiftleft(series_hash, 15) + row_hash


def fill_missing_lags(
    df: DataFrame, median: float | None, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Impute null lags with the median and record how many were null in `n_filled`."""
    lag_cols = lag_names(lags)
    n_filled = sum_columns(F.col(name).isNull().cast("int") for name in lag_cols)
    filled_cols = {name: F.coalesce(name, F.lit(median)) for name in lag_cols}
    return df.withColumns({**filled_cols, "n_filled": n_filled})


def join_lags_as_of(
    requests: DataFrame, history: DataFrame, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Join each request to the lags known before its date and `n_seen`, the count of earlier rows."""
    next_lags = [F.col(lag_name(lag - 1)).alias(lag_name(lag)) for lag in lags]
    dated_df = history.filter(F.col("date").isNotNull())
    lagged_df = compute_series_lags(dated_df, [k - 1 for k in lags])
    snapshots_df = lagged_df.select(
        *DAILY_KEYS, F.col("series_row").alias("n_seen"), *next_lags
    )
    n_days = count_series_rows(dated_df) + requests.count()
    joined_df = join_as_of(
        requests,
        keep_latest(snapshots_df, DAILY_KEYS, ["n_seen"]),
        same_day=False,
        n_days=n_days,
    )
    return joined_df.withColumn("n_seen", F.coalesce("n_seen", F.lit(0)))


def join_history_lags(
    requests: DataFrame,
    tails: DataFrame,
    median: float | None,
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Join each request to its series' latest lags, regardless of request date, and impute nulls.

    `tails` should be materialized, for the reasons given in `joins.join_lookup`.
    """
    return fill_missing_lags(
        requests.join(tails, list(SERIES_KEYS), "left"), median, lags
    )


def compute_series_tails(history: DataFrame, lags: Sequence[int] = LAGS) -> SeriesTails:
    """Compute the latest lags and global median required by `join_history_lags`."""
    tails, median = run_concurrently(
        history.sparkSession,
        lambda: materialize(get_tail_lags(history, lags)),
        lambda: global_median(history),
    )
    return SeriesTails(tails, median, lags)


def with_latest_lags(
    requests: DataFrame, history: DataFrame, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Compute the series tails from the history and apply `join_history_lags`."""
    return join_history_lags(requests, *compute_series_tails(history, lags))
