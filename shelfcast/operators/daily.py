"""Daily tables with one row per store, item and date, and window functions over them.

After deduplication, the date range bounds the length of every series. A whole series can therefore
be windowed or collected safely, regardless of how many raw rows it had.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.columns import (
    DAILY_KEYS,
    LAGS,
    REPORT_ORDER_COLUMNS,
    SERIES_KEYS,
    lag_name,
)
from shelfcast.functions.numeric import all_not_null, excess
from shelfcast.operators.joins import keep_latest
from shelfcast.operators.series import (
    count_series_rows,
    has_long_series,
    in_long_series_bucket,
)
from shelfcast.session import repartition_by_keys


def is_valid_record(value_col: str = "sales") -> Column:
    """Return whether store, item, date and `value_col` are all non-null."""
    return all_not_null([*DAILY_KEYS, value_col])


def deduplicate_daily_sales(history: DataFrame) -> DataFrame:
    """Deduplicate sales by store, item and date, keeping the last valid row in file order."""
    return keep_latest(
        history.filter(is_valid_record()), DAILY_KEYS, ["row_seq"]
    ).select(*DAILY_KEYS, "sales")


def deduplicate_by_series(history: DataFrame) -> DataFrame:
    """Apply `deduplicate_daily_sales`, partitioning by series for downstream per-series operations.

    One shuffle by series, with bounded task sizes, serves both deduplication and those operations.
    Only oversized series are deduplicated beforehand, at the cost of a second shuffle.
    """
    n_rows = count_series_rows(history)
    if has_long_series(history):
        valid_df = history.filter(is_valid_record())
        is_long = in_long_series_bucket(history)
        deduplicated_df = keep_latest(valid_df.filter(is_long), DAILY_KEYS, ["row_seq"])
        history = valid_df.filter(~is_long).unionByName(deduplicated_df)
    return deduplicate_daily_sales(repartition_by_keys(history, SERIES_KEYS, n_rows))


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest valid report for each store, item and date."""
    latest_df = keep_latest(
        reports.filter(is_valid_record()), DAILY_KEYS, REPORT_ORDER_COLUMNS
    )
    return latest_df.select(*DAILY_KEYS, "sales", *REPORT_ORDER_COLUMNS)


def add_null_report_columns(days: DataFrame) -> DataFrame:
    """Add null report columns to history rows so that any actual report takes precedence."""
    null_cols = {
        "reported_at": F.lit(None).cast("timestamp"),
        "report_id": F.lit(None).cast("bigint"),
    }
    return days.withColumns(null_cols)


def clean_stock_counts(counts: DataFrame) -> DataFrame:
    """Drop invalid stock counts and clamp negative stock, which is a booking error, to zero."""
    return counts.filter(is_valid_record("on_hand")).withColumn(
        "on_hand", excess(F.col("on_hand"))
    )


def get_latest_stock_counts(counts: DataFrame) -> DataFrame:
    """Return the most recently entered valid stock count for each store, item and date."""
    return keep_latest(clean_stock_counts(counts), DAILY_KEYS, ["count_id"]).select(
        *DAILY_KEYS, "on_hand"
    )


def get_distinct_request_days(requests: DataFrame) -> DataFrame:
    """Return the distinct non-null store, item and date keys in the requests."""
    return requests.filter(all_not_null(DAILY_KEYS)).select(*DAILY_KEYS).distinct()


def series_date_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date. Range frames count calendar days."""
    return Window.partitionBy(*SERIES_KEYS).orderBy(F.unix_date("date"))


def sales_days_ago(days: int) -> Column:
    """Return the sales exactly `days` calendar days earlier, or null if that date is missing."""
    return F.first("sales").over(series_date_window().rangeBetween(-days, -days))


def preceding_gap_days() -> Column:
    """Return the number of missing days just before each row, or 0 for the first row of a series."""
    return F.coalesce(
        F.datediff("date", F.lag("date").over(series_date_window())) - 1, F.lit(0)
    )


def add_calendar_lags(days: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Add `lag_k`, the sales k calendar days earlier."""
    return days.withColumns({lag_name(lag): sales_days_ago(lag) for lag in lags})


def lags_by_row(days: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Add `lag_k`, the sales k rows earlier in the series, ignoring date gaps."""
    return days.withColumns(
        {lag_name(lag): F.lag("sales", lag).over(series_date_window()) for lag in lags}
    )


def collect_recent_days(days: DataFrame, count: int) -> DataFrame:
    """Collect each series' last `count` days into `recent`, an array of structs, newest first."""
    latest_first_window = Window.partitionBy(*SERIES_KEYS).orderBy(F.col("date").desc())
    day_struct = F.struct(
        "date", *[name for name in days.columns if name not in DAILY_KEYS]
    )
    return (
        days.withColumn("_age", F.row_number().over(latest_first_window))
        .filter(F.col("_age") <= count)
        .groupBy(*SERIES_KEYS)
        .agg(F.sort_array(F.collect_list(day_struct), asc=False).alias("recent"))
    )


def recent_lag_columns(lags: Sequence[int] = LAGS) -> dict[str, Column]:
    """Return the next day's lag columns by name, from the `recent` array of `collect_recent_days`."""
    return {lag_name(lag): F.get("recent.sales", lag - 1) for lag in lags}


def forward_fill_gaps(days: DataFrame) -> DataFrame:
    """Add rows for the missing dates within each series and forward-fill their sales."""
    days_until_next = F.coalesce(
        F.datediff(F.lead("date").over(series_date_window()), "date"), F.lit(1)
    )
    day_offset = F.explode(F.sequence(F.lit(0), F.col("_days_held") - 1))
    return (
        days.withColumn("_days_held", days_until_next)
        .withColumn("gap_days", day_offset)
        .select(
            *SERIES_KEYS,
            F.date_add("date", "gap_days").alias("date"),
            "sales",
            (F.col("gap_days") == 0).alias("observed"),
            "gap_days",
        )
    )
