"""Joins and deduplication that are robust to key skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import DAILY_KEYS, SERIES_KEYS
from shelfcast.functions.numeric import all_not_null
from shelfcast.session import repartition_by_keys
from shelfcast.sources.scratch import materialize

# Log2 of the filter size in `split_by_bloom_filter`: 2^26 bits, stored as 2^20 64-bit words.
_BLOOM_FILTER_BITS = 26


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup table that has at most one row per join key.

    The lookup table is materialized first. Spark then broadcasts it only if its actual size allows,
    and can otherwise split skewed keys of `rows` across tasks. It does not apply that skew handling
    when the other side comes directly from an aggregation or window.
    """
    return rows.join(materialize(lookup_df), list(keys), how)


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without a shuffle, into possible matches and definite non-matches of `keys_df`.

    The keys of `keys_df` are broadcast as a fixed-size Bloom filter. Its false positive rate is
    about 1% at 700,000 keys and rises gradually beyond that.
    """
    bit_index = F.shiftrightunsigned(F.xxhash64(*keys), 64 - _BLOOM_FILTER_BITS)
    word_index = F.shiftright(bit_index, 6).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    bloom_df = keys_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    joined_df = rows.select("*", word_index).join(
        F.broadcast(bloom_df), "_word", "left"
    )
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.filter(might_match).drop("_word", "_bits"), joined_df.filter(
        ~might_match
    ).drop("_word", "_bits")


def aggregate_after_join(
    rows: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by the keys of the preceding join without disabling its skew handling.

    A plain `groupBy` would reuse the join's partitioning, and Spark would keep a skewed key in one
    task to preserve it. Grouping by a struct lets it split the key and shuffle partial aggregates.
    """
    aggregated_df = rows.groupBy(F.struct(*keys).alias("_keys")).agg(*agg_exprs)
    return aggregated_df.select("_keys.*", *aggregated_df.columns[1:])


def keep_latest(
    rows: DataFrame, keys: Sequence[str], newest_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `newest_by`. Nulls rank lowest.

    Uses an aggregation rather than a window, so duplicates are combined before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    if len(newest_by) == 1:
        # Per-column aggregates allow the faster hash aggregation, which a struct would prevent.
        agg_exprs = [F.max_by(name, newest_by[0]).alias(name) for name in value_cols]
        return rows.groupBy(*keys).agg(*agg_exprs).select(*rows.columns)
    sort_struct = F.struct(
        *newest_by, *[name for name in value_cols if name not in newest_by]
    )
    latest_df = rows.groupBy(*keys).agg(F.max(sort_struct).alias("_row"))
    return latest_df.select(*keys, "_row.*").select(*rows.columns)


def join_as_of(
    rows: DataFrame, facts_df: DataFrame, same_day: bool = True, n_days: int = 0
) -> DataFrame:
    """Join each row to the latest fact for its series on or before the row's date.

    `facts_df` must have at most one row per store, item and date. If `same_day` is False, a fact
    takes effect the next day. Only distinct dates are matched, so the date range bounds the size of
    each window partition. `n_days` is the combined row count of both tables, if known, and is used
    to size the partitions.
    """
    payload = F.struct(*[name for name in facts_df.columns if name not in DAILY_KEYS])
    effective_facts_df = facts_df.select(
        *SERIES_KEYS,
        F.date_add("date", 0 if same_day else 1).alias("date"),
        payload.alias("_fact"),
    )
    probe_df = rows.filter(all_not_null(DAILY_KEYS)).select(*DAILY_KEYS).distinct()
    is_probe = F.col("_fact").isNull()
    cumulative_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy("date", is_probe)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    lookup_df = (
        repartition_by_keys(
            effective_facts_df.unionByName(probe_df, allowMissingColumns=True),
            SERIES_KEYS,
            n_days,
        )
        .withColumn(
            "_latest", F.last("_fact", ignorenulls=True).over(cumulative_window)
        )
        .filter(is_probe)
        .select(*DAILY_KEYS, "_latest.*")
    )
    return join_lookup(rows, lookup_df, DAILY_KEYS)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by name, prepending a column that labels the source. Missing columns are null."""
    labeled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs)
