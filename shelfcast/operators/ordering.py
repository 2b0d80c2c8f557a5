"""Row numbers and running totals over a whole table, or over groups too large for one task.

A window that is unpartitioned, or partitioned by a skewed key, sends its rows to a single task.
These functions range-partition the rows instead, process each partition independently and then add
an offset for the preceding partitions. Range boundaries are sampled and can change on
recomputation, so the partitions are materialized before anything is derived from them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.sources.scratch import fix_partitions, materialize

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


class NumberedRows(NamedTuple):
    """A DataFrame with a `row_pos` column, and the counts of numbered and skipped rows."""

    rows: DataFrame
    n_numbered: int
    n_skipped: int = 0


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return sort expressions for the project's standard order: ascending, nulls last."""
    return [F.col(name).asc_nulls_last() for name in columns]


def number_range_partitions(
    partitioned_df: DataFrame,
    order: Sequence[str],
    skip: Column | None = None,
    write_down: Callable[[DataFrame], DataFrame] = materialize,
) -> NumberedRows:
    """Number rows that are already range-partitioned by `order`, without shuffling them again.

    Rows that match `skip` are kept, with a null position.
    """
    skip = F.lit(False) if skip is None else skip
    indexed_df = write_down(
        partitioned_df.sortWithinPartitions(skip, *ascending(order)).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_index": F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
                "_skipped": skip,
            }
        )
    )
    # Collects only one small row per partition.
    partition_counts = (
        indexed_df.groupBy("_range")
        .agg(F.count_if(~F.col("_skipped")), F.count_if("_skipped"))
        .collect()
    )
    partition_sizes = {partition_id: size for partition_id, size, _ in partition_counts}
    position = _partition_offset(partition_sizes) + F.col("_index")
    numbered_df = indexed_df.withColumn("row_pos", F.when(~F.col("_skipped"), position))
    return NumberedRows(
        numbered_df.drop("_range", "_index", "_skipped"),
        n_numbered=sum(partition_sizes.values()),
        n_skipped=sum(skipped for _, _, skipped in partition_counts),
    )


def number_rows(
    df: DataFrame, order: Sequence[str], skip: Column | None = None
) -> NumberedRows:
    """Number rows consecutively from 0. The `order` columns must form a unique key."""
    return number_range_partitions(
        df.repartitionByRange(*ascending(order)), order, skip
    )


def compute_run_offsets(
    runs_df: DataFrame, order: Sequence[str], size_col: str
) -> NumberedRows:
    """Set `row_pos` to each run's start offset: the total size of the runs before it in `order`."""
    partitioned_df = _partition_by_range(runs_df, order)
    partition_sizes = dict(
        partitioned_df.groupBy("_range").agg(F.sum(size_col)).collect()
    )
    local_offset = F.sum(size_col).over(_cumulative_window(["_range"], order)) - F.col(
        size_col
    )
    numbered_df = partitioned_df.withColumn(
        "row_pos", _partition_offset(partition_sizes) + local_offset
    )
    return NumberedRows(
        numbered_df.drop("_range"), n_numbered=sum(partition_sizes.values())
    )


def add_row_position(df: DataFrame, order: Sequence[str] = ("row_seq",)) -> DataFrame:
    """Add `row_pos`, the zero-based row number in `order`. Defaults to source file order."""
    return number_rows(df, order).rows


def sort_and_number(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Like `add_row_position`, but the result is also sorted by `order` and ready to write."""
    partitioned_df = df.repartitionByRange(*ascending(order))
    return number_range_partitions(
        partitioned_df, order, write_down=fix_partitions
    ).rows


def take_first_ordered(df: DataFrame, count: int, order: str = "row_seq") -> DataFrame:
    """Return the first `count` rows by a unique numeric column, with their `row_pos`.

    Prefilters on an approximate quantile that is guaranteed to include those rows, so few extra
    rows are shuffled.
    """
    relative_error = 1e-4
    quantile = (count + 1) / max(df.count(), 1) + 2 * relative_error
    if quantile < 1:
        (cutoff,) = df.approxQuantile(order, [quantile], relative_error)
        df = df.filter(F.col(order) <= cutoff)
    return limit_by_position(add_row_position(df, [order]), count)


def limit_by_position(numbered_df: DataFrame, count: int) -> DataFrame:
    """Return the first `count` rows by `row_pos`, or all rows if there are fewer."""
    return numbered_df.filter(F.col("row_pos") < count)


def rank_small_table(df: DataFrame, order: Sequence[str], rank_col: str) -> DataFrame:
    """Add a 1-based rank to a small table, such as one row per model. Not for unbounded tables."""
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(F.struct(*order), F.struct("*").alias("row")))
    )
    exploded_df = df.agg(sorted_rows.alias("entries")).select(F.posexplode("entries"))
    return exploded_df.select("col.row.*", (F.col("pos") + 1).alias(rank_col))


def add_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    terms: Mapping[str, Column],
) -> DataFrame:
    """Add cumulative sums of `terms` in `order` within each group, for groups of any size.

    Each entry of `terms` adds two columns: `running_<name>`, the sum up to and including the row,
    and `total_<name>`, the group total. Terms and group keys must not be null. Rows that tie in
    `order` stay in one task, so `order` should be nearly unique.
    """
    partitioned_df = _partition_by_range(df, [*group, *order])
    partition_keys = [*group, "_range"]
    group_window = Window.partitionBy(*group)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(*[F.sum(term).alias(f"_{name}") for name, term in terms.items()])
        .select(
            *partition_keys,
            *[
                F.sum(f"_{name}").over(preceding_window).alias(f"_before_{name}")
                for name in terms
            ],
            *[
                F.sum(f"_{name}").over(group_window).alias(f"total_{name}")
                for name in terms
            ],
        )
    )
    local_window = _cumulative_window(partition_keys, order)
    running_totals = {
        f"running_{name}": F.coalesce(f"_before_{name}", F.lit(0))
        + F.sum(term).over(local_window)
        for name, term in terms.items()
    }
    temp_cols = ["_range", *[f"_before_{name}" for name in terms]]
    return (
        partitioned_df.join(offsets_df, partition_keys)
        .withColumns(running_totals)
        .drop(*temp_cols)
    )


def _partition_by_range(df: DataFrame, order: Sequence[str]) -> DataFrame:
    partitioned_df = df.repartitionByRange(*ascending(order))
    return materialize(partitioned_df.withColumn("_range", F.spark_partition_id()))


def _partition_offset(partition_sizes: Mapping[int, int]) -> Column:
    """Return the total size of the partitions that precede each row's partition."""
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=0,
        )
    )
    # Spark constant-folds this into a single array literal, regardless of the partition count.
    return F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("_range")]


def _cumulative_window(group: Sequence[str], order: Sequence[str]) -> WindowSpec:
    ordered_window = Window.partitionBy(*group).orderBy(*ascending(order))
    return ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
