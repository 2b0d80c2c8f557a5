"""Data quality checks for input rows that would fail a run or silently distort its results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import DAILY_KEYS, SERIES_KEYS
from shelfcast.functions.numeric import all_not_null
from shelfcast.operators.joins import join_lookup
from shelfcast.sources.scratch import materialize


def check_history_quality(history_df: DataFrame) -> DataFrame:
    """Validate the sales history and return the number of failing rows per check."""
    sales = F.col("sales")
    value_checks = {
        **_null_checks(),
        "null_sales": sales.isNull(),
        "negative_sales": sales < 0,
    }
    sequence_checks = {
        "repeated_day": F.col("row_seq") > F.col("_first_line"),
        "late_row": F.col("row_seq") > F.col("_overtaken_at"),
    }
    flagged_df = history_df.join(
        _find_duplicate_or_unordered_days(history_df), list(DAILY_KEYS)
    )
    return _union_all(
        [
            _count_failures(history_df, value_checks),
            _count_failures(flagged_df, sequence_checks),
        ]
    )


def check_request_quality(requests_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Validate the requests and return the number of failing rows per check."""
    end_dates_df = history_df.groupBy(*SERIES_KEYS).agg(
        F.max("date").alias("_end"), F.lit(True).alias("_known")
    )
    checks = {
        **_null_checks(),
        "null_id": F.col("id").isNull(),
        "unknown_series": all_not_null(SERIES_KEYS) & F.col("_known").isNull(),
        "inside_history": F.col("date") <= F.col("_end"),
    }
    return _union_all(
        [
            _count_failures(
                join_lookup(requests_df, end_dates_df, SERIES_KEYS), checks
            ),
            _count_duplicates(requests_df, DAILY_KEYS, "repeated_day"),
            _count_duplicates(requests_df, ["id"], "repeated_id"),
        ]
    )


def check_template_quality(template_df: DataFrame) -> DataFrame:
    """Validate the template and return the number of failing rows per check."""
    null_id_count_df = _count_failures(template_df, {"null_id": F.col("id").isNull()})
    return _union_all(
        [null_id_count_df, _count_duplicates(template_df, ["id"], "repeated_id")]
    )


def find_misaligned_lines(requests_df: DataFrame, template_df: DataFrame) -> DataFrame:
    """Return the row positions where the request id and the template id do not match.

    Both inputs need `row_pos`. `found_pos` is the position of the first request with the template id.
    """
    request_ids_df = requests_df.select("row_pos", F.struct("id").alias("request"))
    template_ids_df = template_df.select("row_pos", F.struct("id").alias("line"))
    request_id = F.col("request.id")
    template_id = F.col("line.id")
    mismatched_df = (
        request_ids_df.join(template_ids_df, "row_pos", "full")
        .filter(~F.coalesce(request_id == template_id, F.lit(False)))
        .withColumn("id", template_id)
    )
    first_positions_df = requests_df.groupBy("id").agg(
        F.min("row_pos").alias("found_pos")
    )
    mismatch_reason = (
        F.when(F.col("request").isNull(), "no_request")
        .when(F.col("line").isNull(), "no_template")
        .when(request_id.isNull() | template_id.isNull(), "null_id")
        .when(F.col("found_pos").isNotNull(), "moved")
        .otherwise("unknown_id")
    )
    return join_lookup(mismatched_df, first_positions_df, ["id"]).select(
        "row_pos",
        request_id.alias("request_id"),
        template_id.alias("template_id"),
        mismatch_reason.alias("problem"),
        "found_pos",
    )


def _null_checks() -> dict[str, Column]:
    return {"null_key": ~all_not_null(SERIES_KEYS), "null_date": F.col("date").isNull()}


def _find_duplicate_or_unordered_days(history_df: DataFrame) -> DataFrame:
    """Return the days with duplicate rows, or with a row that arrives after a later date's row.

    `_overtaken_at` is the lowest `row_seq` among later dates in the same series.
    """
    later_days_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy(F.col("date").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return materialize(
        history_df.filter(all_not_null(DAILY_KEYS))
        .groupBy(*DAILY_KEYS)
        .agg(
            F.min("row_seq").alias("_first_line"), F.max("row_seq").alias("_last_line")
        )
        .withColumn("_overtaken_at", F.min("_first_line").over(later_days_window))
        .filter(F.col("_last_line") > F.least("_first_line", "_overtaken_at"))
    )


def _count_failures(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    counts_df = df.agg(
        *[F.count_if(is_invalid).alias(name) for name, is_invalid in checks.items()]
    )
    return counts_df.unpivot([], list(checks), "check_name", "n_rows")


def _count_duplicates(df: DataFrame, keys: Sequence[str], check_name: str) -> DataFrame:
    key_counts_df = df.filter(all_not_null(keys)).groupBy(*keys).count()
    duplicate_count = F.coalesce(F.sum(F.col("count") - 1), F.lit(0))
    return key_counts_df.agg(
        F.lit(check_name).alias("check_name"), duplicate_count.alias("n_rows")
    )


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
