"""Feature engineering jobs that build model inputs from the raw history and the requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import (
    CALENDAR_COLUMNS,
    DAILY_KEYS,
    REQUEST_COLUMNS,
    SERIES_KEYS,
    feature_names,
    lag_names,
)
from shelfcast.operators.daily import (
    deduplicate_by_series,
    forward_fill_gaps,
    add_calendar_lags,
)
from shelfcast.operators.features import (
    add_calendar_features,
    join_lags_as_of,
    with_latest_lags,
)
from shelfcast.operators.holdout import positional_split
from shelfcast.operators.ordering import add_row_position
from shelfcast.operators.quantiles import global_median
from shelfcast.operators.series import (
    get_tail_lags,
    add_lag_features,
    collect_series_arrays,
    series_sizes,
    sort_series,
)
from shelfcast.sources.csv_files import write_partitions
from shelfcast.sources.scratch import resolve_output_path
from shelfcast.sources.tables import HISTORY, REQUESTS


def history_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every history row with calendar features and sales lagged by 1, 7 and 30 rows."""
    history = HISTORY.read(spark, data_dir)
    features = add_calendar_features(add_lag_features(history))
    return features.select(*history.columns, *CALENDAR_COLUMNS, *lag_names())


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable examples, split by row position into training and validation sets."""
    split = positional_split(HISTORY.read(spark, data_dir))
    return split.labelled.select(
        "row_seq", "row_pos", "split", "date", *feature_names(), "sales"
    )


def global_sales_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of all sales, which is used to impute missing lags."""
    history = HISTORY.read(spark, data_dir)
    median = F.lit(global_median(history)).cast("double")
    return history.agg(F.count("sales").alias("n_values"), median.alias("median_sales"))


def series_sales_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each series' sales into a date-ordered array, for tools that work per series."""
    return collect_series_arrays(HISTORY.read(spark, data_dir))


def series_tail_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' last, 7th-last and 30th-last sales, the lags used for forecasting."""
    history = HISTORY.read(spark, data_dir)
    return series_sizes(history).join(get_tail_lags(history), list(SERIES_KEYS))


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request with the nine model features. `n_filled` counts median-imputed lags."""
    requests = add_calendar_features(add_row_position(REQUESTS.read(spark, data_dir)))
    features = with_latest_lags(requests, HISTORY.read(spark, data_dir))
    return features.select(
        "row_seq", "row_pos", "id", "date", *feature_names(), "n_filled"
    )


def request_lags_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request with point-in-time lags from before its date, to avoid data leakage."""
    requests_with_lags = join_lags_as_of(
        REQUESTS.read(spark, data_dir), HISTORY.read(spark, data_dir)
    )
    return requests_with_lags.select(*REQUEST_COLUMNS, "n_seen", *lag_names())


def calendar_day_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar-day lags, which are not shifted by gaps or duplicate dates."""
    return add_calendar_lags(deduplicate_by_series(HISTORY.read(spark, data_dir)))


def daily_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing dates in each series, so that row-based and calendar-day lags match."""
    return forward_fill_gaps(deduplicate_by_series(HISTORY.read(spark, data_dir)))


def sorted_history_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history as CSV sorted by store, item and date, with old and new row positions."""
    numbered_history = add_row_position(
        HISTORY.read(spark, data_dir)
    ).withColumnRenamed("row_pos", "file_pos")
    sorted_history = sort_series(numbered_history).select(
        "row_pos", "file_pos", "row_seq", *DAILY_KEYS, "sales"
    )
    write_partitions(
        sorted_history, resolve_output_path(spark, output_dir, "sorted_history")
    )
    return sorted_history
