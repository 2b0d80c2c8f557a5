"""Approximate aggregations using mergeable sketches. Only sketches are shuffled, never raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import DAILY_KEYS, SERIES_KEYS
from shelfcast.functions.numeric import all_not_null
from shelfcast.operators.joins import union_with_label

# 2**14 registers keep the standard error of a distinct count under 1%.
_HLL_PRECISION = 14


def approx_quantile_array(
    value: Column, field_name: str, percents: Sequence[int], rank_error: float
) -> Column:
    """Aggregate `value` into an array of (`percent`, approximate quantile) structs.

    The sketch uses twice the requested accuracy to allow for rounding to integer ranks.
    """
    probabilities = [percent / 100 for percent in percents]
    quantiles = F.percentile_approx(value, probabilities, round(2 / rank_error))
    return F.arrays_zip(
        F.lit(list(percents)).alias("percent"), quantiles.alias(field_name)
    )


def estimate_sales_quantiles(
    history: DataFrame,
    percents: Sequence[int] = (5, 25, 50, 75, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate sales quantiles per store and chain-wide. Null stores count only chain-wide."""
    non_null_sales = history.filter(F.col("sales").isNotNull())
    quantiles = approx_quantile_array(
        F.col("sales"), "sales", percents, rank_error
    ).alias("_table")
    agg_exprs = F.count("*").alias("n_values"), quantiles
    # Two scans are cheaper than a rollup, which would sort every row twice.
    quantiles_by_level = {
        "store": non_null_sales.filter(F.col("store").isNotNull())
        .groupBy("store")
        .agg(*agg_exprs),
        "chain": non_null_sales.agg(*agg_exprs),
    }
    exploded = union_with_label(quantiles_by_level, "level").select(
        "*", F.inline("_table")
    )
    return exploded.select("level", "store", "percent", "n_values", "sales")


def estimate_error_quantiles(
    errors: DataFrame,
    percents: Sequence[int] = (75, 90, 95, 99),
    rank_error: float = 0.005,
) -> DataFrame:
    """Estimate quantiles of the signed forecast `error` for each item."""
    quantiles = approx_quantile_array(F.col("error"), "error", percents, rank_error)
    return (
        errors.groupBy("item")
        .agg(F.count("*").alias("n_errors"), quantiles.alias("_table"))
        .select("*", F.inline("_table"))
        .select("item", "percent", "n_errors", "error")
    )


def estimate_active_counts(history: DataFrame) -> DataFrame:
    """Estimate distinct counts of series, stores and items with sales by month, year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall counts.
    """
    distinct_cols = {
        "n_series": F.xxhash64(*SERIES_KEYS),
        "n_stores": "store",
        "n_items": "item",
    }
    monthly_sketches = (
        history.filter(all_not_null(DAILY_KEYS) & (F.col("sales") > 0))
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            *[
                F.hll_sketch_agg(col, _HLL_PRECISION).alias(name)
                for name, col in distinct_cols.items()
            ],
        )
    )
    level = (
        F.when(F.grouping("month") == 0, "month")
        .when(F.grouping("year") == 0, "year")
        .otherwise("all")
    )
    return (
        monthly_sketches.withColumn("year", F.trunc("month", "year"))
        .rollup("year", "month")
        .agg(
            level.alias("level"),
            F.sum("n_rows").alias("n_rows"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_cols
            ],
        )
        .select(
            "level",
            F.coalesce("month", "year").alias("period_start"),
            "n_rows",
            *distinct_cols,
        )
    )
