"""Exact medians and quantiles for columns of any size.

Values are first aggregated into a histogram, which is compact because sales values repeat heavily,
and then ranked with `add_running_totals`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.ordering import add_running_totals

# Spark's exact `percentile` holds every distinct value in one task, which is safe up to this size.
SMALL_HISTOGRAM_ROWS = 100_000


def value_counts(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Count the occurrences of each distinct non-null value per group, as column `n`."""
    return (
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("n"))
    )


def cumulative_value_counts(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return `value_counts` with each group's cumulative count `running_n` and total `total_n`."""
    return add_running_totals(
        value_counts(rows, group_cols, value_col),
        group_cols,
        [value_col],
        {"n": F.col("n")},
    )


def discrete_quantile(value_col: str, quantile: Column | float) -> Column:
    """Aggregate `cumulative_value_counts` to the lowest value whose empirical CDF reaches `quantile`."""
    return F.min(
        F.when(F.col("running_n") / F.col("total_n") >= quantile, F.col(value_col))
    )


def compute_medians(
    rows: DataFrame, columns: Sequence[str], small_histogram: int = SMALL_HISTOGRAM_ROWS
) -> dict[str, float | None]:
    """Return each column's exact median, ignoring nulls and averaging the two middle values."""
    histogram_df = value_counts(
        rows.unpivot([], list(columns), "name", "value"), ["name"], "value"
    )
    # The limit only bounds the cost of the fast path; if it is reached, this result is discarded.
    median_rows = (
        histogram_df.limit(small_histogram + 1)
        .groupBy("name")
        .agg(
            F.percentile("value", 0.5, F.col("n")).alias("median"),
            F.count("*").alias("size"),
        )
        .collect()
    )
    if sum(row.size for row in median_rows) > small_histogram:
        middle_df = _middle_values(histogram_df)
        median_rows = (
            middle_df.groupBy("name").agg(F.avg("value").alias("median")).collect()
        )
    return dict.fromkeys(columns) | {row.name: row.median for row in median_rows}


def _middle_values(histogram_df: DataFrame) -> DataFrame:
    """Return the one or two values per column that have at most half of the rows on either side."""
    cumulative_df = add_running_totals(
        histogram_df, ["name"], ["value"], {"n": F.col("n")}
    )
    n_below = F.col("running_n") - F.col("n")
    n_above = F.col("total_n") - F.col("running_n")
    return cumulative_df.filter(2 * F.greatest(n_below, n_above) <= F.col("total_n"))


def global_median(rows: DataFrame, name: str = "sales") -> float | None:
    """Return the exact median of one column, or None if it has no non-null values."""
    return compute_medians(rows, [name])[name]
