"""Operators on raw series, which may contain duplicate dates and so have an unbounded row count.

Lags are row-based, not calendar-based: gaps are not filled, and duplicate dates and null values
each count as a row. Rows with a null key do not belong to any series.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import LAGS, SALES_PANEL, PanelSpec, lag_name
from shelfcast.functions.numeric import all_not_null
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.ordering import ascending, add_row_position, sort_and_number
from shelfcast.session import repartition_by_keys

# Longer series are split into chunks of this size. One chunk holds 13 years of daily data.
CHUNK_ROWS = 5_000

# Long series are tracked by hash bucket to bound the amount of data collected to the driver.
_NUM_BUCKETS = 1 << 14

# Size statistics for each live history DataFrame, keyed by the series key column names.
_SIZE_STATS_CACHE: WeakKeyDictionary[
    DataFrame, dict[tuple[str, ...], _SeriesSizeStats]
] = WeakKeyDictionary()


class _SeriesSizeStats(NamedTuple):
    """Maximum and total series row counts, and the hash buckets that contain long series."""

    longest: int
    total: int
    long_buckets: list[int]


class _SeriesChunks(NamedTuple):
    """Series rows grouped into chunks of bounded size.

    `is_own` is false for overlap rows copied from the previous chunk. `rows_before` is the
    zero-based offset of the chunk's first row within its series, even if that is an overlap row.
    """

    rows: DataFrame
    group: list[str]
    is_own: Column
    rows_before: Column


def find_long_series(
    history: DataFrame, panel: PanelSpec = SALES_PANEL, piece_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return the keys of the series with more than `piece_rows` rows."""
    return (
        series_sizes(history, panel)
        .filter(F.col("n_rows") > piece_rows)
        .select(*panel.keys)
    )


def has_long_series(
    history: DataFrame, panel: PanelSpec = SALES_PANEL, piece_rows: int = CHUNK_ROWS
) -> bool:
    """Return whether any series exceeds `piece_rows`. Affects only the query plan, never results.

    Statistics are cached for the lifetime of the DataFrame, so a job's operators share one scan.
    """
    return _sizes(history, panel).longest > piece_rows


def count_series_rows(history: DataFrame, panel: PanelSpec = SALES_PANEL) -> int:
    """Count the rows with non-null series keys, sharing the cached scan with `has_long_series`."""
    return _sizes(history, panel).total


def in_long_series_bucket(history: DataFrame, panel: PanelSpec = SALES_PANEL) -> Column:
    """Return a predicate that matches all long series without a join. May have false positives."""
    buckets = ", ".join(map(str, _sizes(history, panel).long_buckets))
    return F.expr(f"{_bucket_expr(panel)} IN ({buckets})") if buckets else F.lit(False)


def _bucket_expr(panel: PanelSpec) -> str:
    quoted_keys = ", ".join(f"`{name.replace('`', '``')}`" for name in panel.keys)
    return f"pmod(xxhash64({quoted_keys}), {_NUM_BUCKETS})"


def _sizes(history: DataFrame, panel: PanelSpec) -> _SeriesSizeStats:
    stats_by_keys = _SIZE_STATS_CACHE.setdefault(history, {})
    keys = tuple(panel.keys)
    if keys not in stats_by_keys:
        long_bucket = F.when(F.col("n_rows") > CHUNK_ROWS, F.expr(_bucket_expr(panel)))
        agg_exprs = F.max("n_rows"), F.sum("n_rows"), F.collect_set(long_bucket)
        max_rows, total_rows, buckets = (
            series_sizes(history, panel).agg(*agg_exprs).first()
        )
        stats_by_keys[keys] = _SeriesSizeStats(
            max_rows or 0, total_rows or 0, sorted(buckets)
        )
    return stats_by_keys[keys]


def _chunk_long_series(
    history: DataFrame, overlap: int, panel: PanelSpec, piece_rows: int
) -> _SeriesChunks:
    """Split long series into chunks, each prefixed with `overlap` rows from the previous chunk."""
    keys = list(panel.keys)
    piece_rows = max(piece_rows, overlap)
    rows = history.filter(all_not_null(keys))
    if not has_long_series(history, panel, piece_rows):
        return _SeriesChunks(rows, keys, is_own=F.lit(True), rows_before=F.lit(0))

    long_series_keys = find_long_series(history, panel, piece_rows)
    flagged_rows = join_lookup(
        rows, long_series_keys.withColumn("_long", F.lit(True)), keys
    )
    short_rows = flagged_rows.filter(F.col("_long").isNull())
    long_rows = add_row_position(
        flagged_rows.filter("_long").select(
            *panel.full_order, F.struct(*rows.columns).alias("_row")
        ),
        panel.full_order,
    )
    start_positions = long_rows.groupBy(*keys).agg(F.min("row_pos").alias("_start"))
    row_index = F.col("row_pos") - F.col("_start")
    first_chunk = F.floor(row_index / piece_rows)
    last_chunk = F.floor((row_index + overlap) / piece_rows)
    chunked_rows = join_lookup(long_rows, start_positions, keys).select(
        "_row.*",
        F.posexplode(F.sequence(first_chunk, last_chunk)).alias("_copy", "_piece"),
    )
    unchunked_rows = short_rows.select(
        *rows.columns, F.lit(0).alias("_copy"), F.lit(0).alias("_piece")
    )
    return _SeriesChunks(
        chunked_rows.unionByName(unchunked_rows),
        [*keys, "_piece"],
        is_own=F.col("_copy") == 0,
        rows_before=F.greatest(F.col("_piece") * piece_rows - overlap, F.lit(0)),
    )


def compute_series_lags(
    history: DataFrame,
    lags: Sequence[int] = LAGS,
    panel: PanelSpec = SALES_PANEL,
    *,
    in_order: bool = False,
    piece_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add lag columns and a 1-based `series_row` number, dropping rows with a null series key.

    With `in_order`, the single shuffle uses range partitioning, so the output partitions are in
    series order and `number_range_partitions` can use them without repartitioning.
    """
    chunks = _chunk_long_series(history, max(lags), panel, piece_rows)
    rows = chunks.rows
    partition_cols = chunks.group
    n_rows = count_series_rows(history, panel)
    if in_order:
        # Partition by a single struct key. If a key column were constant, Spark would drop it
        # from the window's partitioning and add a second, hash-based shuffle.
        rows = rows.withColumn("_group", F.struct(*partition_cols))
        rows = repartition_by_keys(rows, ["_group"], n_rows, by_range=True)
        partition_cols = [*partition_cols, "_group"]
    else:
        rows = repartition_by_keys(rows, partition_cols, n_rows)
    window = Window.partitionBy(*partition_cols).orderBy(*ascending(panel.time_order))
    new_cols = {lag_name(lag): F.lag(panel.value, lag).over(window) for lag in lags}
    new_cols["series_row"] = chunks.rows_before.cast("bigint") + F.row_number().over(
        window
    )
    return (
        rows.withColumns(new_cols)
        .filter(chunks.is_own)
        .select(*history.columns, *new_cols)
    )


def add_lag_features(
    history: DataFrame, lags: Sequence[int] = LAGS, panel: PanelSpec = SALES_PANEL
) -> DataFrame:
    """Add `lag_k`, the value k rows earlier in the series, to every row of the history."""
    null_key_rows = history.filter(~all_not_null(panel.keys))
    lagged_rows = compute_series_lags(history, lags, panel).drop("series_row")
    return lagged_rows.unionByName(null_key_rows, allowMissingColumns=True)


def get_last_rows(
    history: DataFrame, count: int, panel: PanelSpec = SALES_PANEL
) -> DataFrame:
    """Return the last `count` rows of each series, ranked by `age` (1 is the last row).

    Spark applies the rank limit within each input partition, so long series are trimmed before
    the shuffle.
    """
    latest_first_window = Window.partitionBy(*panel.keys).orderBy(
        *[F.col(name).desc_nulls_first() for name in panel.time_order]
    )
    return (
        history.filter(all_not_null(panel.keys))
        .withColumn("age", F.row_number().over(latest_first_window))
        .filter(F.col("age") <= count)
    )


def get_tail_lags(
    history: DataFrame, lags: Sequence[int] = LAGS, panel: PanelSpec = SALES_PANEL
) -> DataFrame:
    """Return each series' next-day lags, where `lag_k` is its k-th value from the end."""
    lag_exprs = [
        F.max(F.when(F.col("age") == lag, F.col(panel.value))).alias(lag_name(lag))
        for lag in lags
    ]
    return get_last_rows(history, max(lags), panel).groupBy(*panel.keys).agg(*lag_exprs)


def series_sizes(history: DataFrame, panel: PanelSpec = SALES_PANEL) -> DataFrame:
    """Return the row count of each series as `n_rows`."""
    rows = history.filter(all_not_null(panel.keys))
    return rows.groupBy(*panel.keys).agg(F.count("*").alias("n_rows"))


def collect_series_arrays(
    history: DataFrame, panel: PanelSpec = SALES_PANEL, piece_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return one row per series with its date range and a time-ordered array of its values.

    Each array must fit in a single task's memory. Long series are sorted chunk by chunk and only
    their value arrays are merged. Nothing else in the library depends on these arrays.
    """
    chunks = _chunk_long_series(history, 0, panel, piece_rows)
    sortable_entry = F.struct(
        F.col(panel.date).isNull(), *panel.time_order, panel.value
    )
    chunk_arrays = chunks.rows.groupBy(*chunks.group).agg(
        F.count("*").alias("n_rows"),
        F.min(panel.date).alias("first_date"),
        F.max(panel.date).alias("last_date"),
        F.sort_array(F.collect_list(sortable_entry))
        .getField(panel.value)
        .alias("values"),
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct(chunks.rows_before, "values")))
    return chunk_arrays.groupBy(*panel.keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.flatten(sorted_chunks.getField("values")).alias(f"{panel.value}_values"),
    )


def sort_series(history: DataFrame, panel: PanelSpec = SALES_PANEL) -> DataFrame:
    """Sort by series keys and date, nulls last, and add each row's position as `row_pos`."""
    return sort_and_number(history, panel.full_order)
