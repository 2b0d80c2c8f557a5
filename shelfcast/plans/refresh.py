"""Jobs that incrementally update stored tables from new and corrected sales reports.

Each merge writes only what changed and is safe to interrupt or rerun. Reports may arrive out of
order, because each stored daily row records which report its sales value came from.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import (
    DAILY_KEYS,
    LAGS,
    REPORT_ORDER_COLUMNS,
    REQUEST_COLUMNS,
    SERIES_KEYS,
    lag_names,
)
from shelfcast.functions.accuracy import lag_mean
from shelfcast.functions.numeric import EPSILON, any_of
from shelfcast.operators.daily import (
    add_null_report_columns,
    deduplicate_by_series,
    is_valid_record,
    lags_by_row,
    get_latest_reports,
    collect_recent_days,
    recent_lag_columns,
)
from shelfcast.operators.features import join_history_lags
from shelfcast.operators.joins import split_by_bloom_filter
from shelfcast.operators.quantiles import global_median
from shelfcast.session import repartition_by_keys, run_concurrently
from shelfcast.sources import folders
from shelfcast.sources.scratch import materialize, resolve_output_path
from shelfcast.sources.stored import KeyedTable
from shelfcast.sources.tables import HISTORY, REPORTS, REQUESTS

DAY_SCHEMA = "store bigint, item bigint, date date, sales double, reported_at timestamp, report_id bigint"


def open_daily_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the daily sales table, which keeps the latest reported value for each key."""
    return KeyedTable(
        spark, path, DAY_SCHEMA, DAILY_KEYS, REPORT_ORDER_COLUMNS, dated_by="date"
    )


class DailyHistory:
    """Deduplicated daily sales, with quarantine tables for invalid reports and history rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.days = open_daily_table(spark, folders.join(path, "days"))
        quarantine_path = folders.join(path, "quarantine")
        self.quarantine = KeyedTable(
            spark, quarantine_path, REPORTS.schema, ["report_id"]
        )
        invalid_history_path = folders.join(path, "unusable_history")
        self.set_aside = KeyedTable(
            spark, invalid_history_path, HISTORY.schema, ["row_seq"]
        )

    def create(self, history_df: DataFrame) -> None:
        """Initialise the tables from the raw history, unless they already exist."""
        run_concurrently(
            history_df.sparkSession,
            lambda: self.days.create(
                add_null_report_columns(deduplicate_by_series(history_df))
            ),
            lambda: self.set_aside.create(history_df.filter(~is_valid_record())),
        )

    def merge(self, reports_df: DataFrame, version: int | None = None) -> None:
        run_concurrently(
            reports_df.sparkSession,
            lambda: self.days.merge(get_latest_reports(reports_df), version),
            lambda: self.quarantine.merge(
                reports_df.filter(~is_valid_record()).distinct(), version
            ),
        )


def open_lag_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of daily sales with their row-based lag features."""
    schema = ", ".join([DAY_SCHEMA, *[f"{name} double" for name in lag_names()]])
    return KeyedTable(spark, path, schema, DAILY_KEYS, dated_by="date")


def refresh_lags(table: KeyedTable, reports_df: DataFrame) -> DataFrame:
    """Upsert reports into a table from `open_lag_table`; return rows whose sales or lags changed.

    Only the series that have a report are shuffled and recomputed.
    """
    updates_df = get_latest_reports(reports_df).select(
        *DAILY_KEYS, F.struct(*REPORT_ORDER_COLUMNS, "sales").alias("_report")
    )
    value_columns = ["sales", *lag_names()]
    existing_df, _ = split_by_bloom_filter(table.read(), reports_df, SERIES_KEYS)
    existing_df = existing_df.select(
        *DAILY_KEYS,
        F.struct(*REPORT_ORDER_COLUMNS, "sales").alias("_held"),
        F.struct(*value_columns).alias("_before"),
    )
    has_changed = any_of(
        ~F.col(name).eqNullSafe(F.col("_before")[name]) for name in value_columns
    )
    change_type = F.when(F.col("_before").isNull(), "inserted").when(
        has_changed, "updated"
    )
    upserts_df = materialize(
        existing_df.unionByName(updates_df, allowMissingColumns=True)
        .transform(table.shuffle, SERIES_KEYS, reports_df.count())
        .groupBy(*DAILY_KEYS)
        .agg(*[F.max(name).alias(name) for name in ("_held", "_before", "_report")])
        .withColumn("_kept", F.greatest("_held", "_report"))
        .select("*", "_kept.*")
        .transform(lags_by_row)
        .withColumn("change", change_type)
        .filter(F.col("change").isNotNull() | (F.col("_kept") != F.col("_held")))
        .select(*DAILY_KEYS, *value_columns, *REPORT_ORDER_COLUMNS, "change")
    )
    table.merge(upserts_df)
    return upserts_df.filter(F.col("change").isNotNull()).drop(*REPORT_ORDER_COLUMNS)


def open_forecast_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table that stores one forecast per request."""
    return KeyedTable(spark, path, f"{REQUESTS.schema}, forecast double", ["row_seq"])


def forecast_from_daily_sales(requests_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Add `forecast`, the lag mean at the end of each request's series of daily sales."""
    partitioned_df = repartition_by_keys(daily_df, SERIES_KEYS, daily_df.count())
    tails_df = (
        collect_recent_days(partitioned_df, max(LAGS))
        .withColumns(recent_lag_columns())
        .drop("recent")
    )
    tails_df, median = run_concurrently(
        daily_df.sparkSession,
        partial(materialize, tails_df),
        partial(global_median, daily_df),
    )
    lagged_df = join_history_lags(requests_df, tails_df, median)
    return lagged_df.select(*requests_df.columns, lag_mean().alias("forecast"))


def refresh_forecasts(table: KeyedTable, daily_df: DataFrame) -> DataFrame:
    """Update a table from `open_forecast_table` using current daily sales; return changed rows."""
    old = F.col("old_forecast")
    new = F.col("forecast")
    recomputed_df = forecast_from_daily_sales(
        table.read().withColumnRenamed("forecast", "old_forecast"), daily_df
    )
    changed_df = materialize(
        recomputed_df.filter(
            (F.abs(new - old) > EPSILON) | (old.isNull() & new.isNotNull())
        )
    )
    table.merge(changed_df)
    return changed_df.select(*REQUEST_COLUMNS, old, new.alias("new_forecast"))


def history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the reports into the stored history and return it with each row's change type."""
    daily_history = DailyHistory(
        spark, resolve_output_path(spark, output_dir, "daily_history")
    )
    daily_history.create(HISTORY.read(spark, data_dir))
    daily_history.merge(REPORTS.read(spark, data_dir))

    previous_sales = F.col("previous_sales")
    change_type = (
        F.when(F.col("report_id").isNull(), "kept")
        .when(previous_sales.isNull(), "inserted")
        .when(previous_sales == F.col("sales"), "confirmed")
        .otherwise("updated")
    )
    # Days without a report keep their previous sales, so only reported days need the join.
    reported_df = materialize(
        daily_history.days.read().filter(F.col("report_id").isNotNull())
    )
    original_df = daily_history.days.read(version=0).select(
        *DAILY_KEYS, F.col("sales").alias("previous_sales")
    )
    candidates_df, unreported_df = split_by_bloom_filter(
        original_df, reported_df, DAILY_KEYS
    )
    merged_df = (
        daily_history.days.shuffle(candidates_df, DAILY_KEYS)
        .join(
            daily_history.days.shuffle(reported_df, DAILY_KEYS),
            list(DAILY_KEYS),
            "full",
        )
        .unionByName(unreported_df, allowMissingColumns=True)
        .withColumn("sales", F.coalesce("sales", previous_sales))
    )
    return merged_df.select(
        *DAILY_KEYS, "sales", previous_sales, "report_id", change_type.alias("change")
    )


def lag_feature_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored lag table; return changed days and the later rows whose lags they shift."""
    table = open_lag_table(spark, resolve_output_path(spark, output_dir, "daily_lags"))
    table.create(
        add_null_report_columns(
            lags_by_row(deduplicate_by_series(HISTORY.read(spark, data_dir)))
        )
    )
    return refresh_lags(table, REPORTS.read(spark, data_dir))


def forecast_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the reports, recompute all stored forecasts and return those that changed."""
    daily_history = DailyHistory(
        spark, resolve_output_path(spark, output_dir, "daily_history")
    )
    daily_history.create(HISTORY.read(spark, data_dir))
    forecast_table = open_forecast_table(
        spark, resolve_output_path(spark, output_dir, "request_forecasts")
    )
    original_df = daily_history.days.read(version=0).select(*DAILY_KEYS, "sales")
    forecast_table.create(
        forecast_from_daily_sales(REQUESTS.read(spark, data_dir), original_df)
    )

    daily_history.merge(REPORTS.read(spark, data_dir))
    return refresh_forecasts(
        forecast_table, daily_history.days.read().select(*DAILY_KEYS, "sales")
    )
