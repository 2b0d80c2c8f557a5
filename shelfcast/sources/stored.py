"""Incrementally updated Parquet tables that tolerate interruptions and reruns.

Every write goes to a numbered subfolder that is visible only once it has a `_SUCCESS` marker. An
interrupted write therefore has no effect, and retrying a write under the same number is idempotent.
Each table supports a single writer at a time.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from shelfcast.functions.calendar import utc_date
from shelfcast.operators.joins import keep_latest, split_by_bloom_filter
from shelfcast.session import repartition_by_keys
from shelfcast.sources import folders

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_BATCH = "batch"
_PERIOD, _PERIOD_DAYS = "period", 28
_SMALL_TABLE_BYTES = 16 << 20


@dataclass(frozen=True)
class AppendTable:
    """An append-only table, written in numbered batches."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        write_once(
            _cast_to_schema(df, self.schema),
            folders.numbered_path(self.path, _BATCH, batch_id),
        )

    def read(self) -> DataFrame:
        return _read_or_empty(
            self.spark,
            self.schema,
            _list_complete_folders(self.spark, self.path, _BATCH).values(),
        )


class MergeResult(NamedTuple):
    """The rows a merge wrote, read back from storage for cheap reuse, and their periods."""

    rows: DataFrame
    periods: set[int]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as snapshots plus later change sets.

    A merge writes only its own rows, regardless of table size. For each key, the row with the
    highest `newest_by` values wins, with ties going to the later merge. A read shuffles only the
    changes and the snapshot rows that they may replace.

    `dated_by` names a date or timestamp key column that partitions the table into periods of four
    full weeks, which reads can prune. After `most_changes` merges, the affected periods are
    compacted into a new snapshot; other periods are not rewritten.
    `days_per_row` is the number of days stored in each row, so that wide rows get more tasks.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    most_changes: int = 64
    dated_by: str | None = None
    days_per_row: int = 1

    def exists(self) -> bool:
        """Return whether the table has any committed write."""
        return any(self._current())

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot, which must be unique by key. No-op if the table exists."""
        if not self.exists():
            self._write(_cast_to_schema(df, self.schema), _SNAPSHOT, 0)

    def next_version(self) -> int:
        """Return the version of the next merge. The version of an interrupted merge is reused."""
        snapshots, changes = self._current()
        return max([0, *snapshots, *changes]) + 1

    def merge(
        self, df: DataFrame, version: int | None = None, withdraw: Column | bool = False
    ) -> MergeResult:
        """Upsert the rows of `df`. Rows that match `withdraw` delete their key instead."""
        version = version or self.next_version()
        metadata_columns = {"_version": F.lit(version), "_withdrawn": F.lit(withdraw)}
        path = self._write(
            _cast_to_schema(df.withColumns(metadata_columns), self._full_schema),
            _CHANGES,
            version,
        )
        if len(self._current()[1]) >= self.most_changes:
            self.compact()
        period_paths = self._periods(path)
        return MergeResult(
            _read_or_empty(self.spark, self.schema, period_paths.values()),
            set(period_paths),
        )

    def compact(self) -> None:
        """Compact all pending changes into a new snapshot of the affected periods."""
        _, changes = self._current()
        if changes:
            affected_periods = {
                period for path in changes.values() for period in self._periods(path)
            }
            # Write tombstones too, so that a fully deleted period still supersedes older snapshots.
            self._write(
                self._settle(math.inf, affected_periods), _SNAPSHOT, max(changes)
            )

    def read(
        self, version: float = math.inf, periods: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table as of `version` (default: latest). Later merges do not alter the result."""
        return (
            self._settle(version, periods)
            .filter(_is_not_deleted())
            .drop("_version", "_withdrawn")
        )

    def periods_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct periods in `df`. The date range bounds the size of the result."""
        return {
            period
            for (period,) in df.select(self._period()).distinct().dropna().collect()
        }

    def shuffle(self, df: DataFrame, keys: Sequence[str], n_rows: int = 0) -> DataFrame:
        """Repartition by `keys`, sized for `n_rows` plus this table's rows (skipped if it is small)."""
        if folders.get_size_bytes(self.spark, self.path) > _SMALL_TABLE_BYTES:
            snapshots, changes = (
                map(self._periods, paths.values()) for paths in self._current()
            )
            active_writes = [reduce(operator.or_, snapshots, {}), *changes]
            paths = [
                path for period_paths in active_writes for path in period_paths.values()
            ]
            n_rows += (
                self.days_per_row
                * _read_or_empty(self.spark, self.schema, paths).count()
            )
        return repartition_by_keys(df, keys, n_rows)

    def _settle(self, version: float, periods: Collection[int] | None) -> DataFrame:
        """Return the latest row for each key, including tombstones."""

        def list_partitions(paths: Mapping[int, str]) -> list[tuple[int, str]]:
            partitions = [
                entry
                for path in paths.values()
                for entry in self._periods(path).items()
            ]
            return [
                entry for entry in partitions if periods is None or entry[0] in periods
            ]

        def read_paths(paths: Collection[str]) -> DataFrame:
            return _read_or_empty(self.spark, self._full_schema, paths)

        snapshots, changes = map(list_partitions, self._current(version))
        latest_snapshots = dict(snapshots)
        if not changes:
            return read_paths(latest_snapshots.values())
        changes_df = read_paths([path for _, path in changes])
        candidates_df, unaffected_dfs = changes_df, []
        if affected_paths := [
            latest_snapshots.pop(period)
            for period in dict(changes)
            if period in latest_snapshots
        ]:
            maybe_matched_df, unmatched_df = split_by_bloom_filter(
                read_paths(affected_paths).filter(_is_not_deleted()),
                changes_df,
                self.keys,
            )
            candidates_df = changes_df.unionByName(maybe_matched_df)
            unaffected_dfs = [unmatched_df]
        if latest_snapshots:
            unaffected_dfs.append(read_paths(latest_snapshots.values()))
        # A key has at most one row per merge, so map-side aggregation would gain nothing.
        latest_df = keep_latest(
            self.shuffle(candidates_df, self.keys),
            self.keys,
            [*self.newest_by, "_version"],
        )
        return reduce(DataFrame.unionByName, unaffected_dfs, latest_df)

    @property
    def _full_schema(self) -> str:
        return f"{self.schema}, _version bigint, _withdrawn boolean"

    def _period(self) -> Column:
        date_col = F.col(self.dated_by)
        if StructType.fromDDL(self.schema)[self.dated_by].dataType == TimestampType():
            date_col = utc_date(date_col)
        # The Unix epoch is a Thursday, so offset by 3 days to start periods on Mondays.
        return F.floor((F.unix_date(date_col) + 3) / _PERIOD_DAYS)

    def _periods(self, path: str) -> dict[int, str]:
        """Map each period of a write to its partition path. Unpartitioned tables use period 0."""
        if not self.dated_by:
            return {0: path}
        names = (
            name
            for name in folders.list_names(self.spark, path)
            if name.startswith(_PERIOD)
        )
        return {int(name.partition("=")[2]): folders.join(path, name) for name in names}

    def _write(self, df: DataFrame, prefix: str, version: int) -> str:
        path = folders.numbered_path(self.path, prefix, version)
        if self.dated_by:
            write_once(df.withColumn(_PERIOD, self._period()), path, [_PERIOD])
        else:
            write_once(df, path)
        return path

    def _current(
        self, version: float = math.inf
    ) -> tuple[dict[int, str], dict[int, str]]:
        """Return the paths of all snapshots and of the changes since the last, in version order."""
        snapshots = _list_complete_folders(
            self.spark, self.path, _SNAPSHOT, last=version
        )
        first_change_version = max(snapshots, default=0) + 1
        return snapshots, _list_complete_folders(
            self.spark, self.path, _CHANGES, first_change_version, last=version
        )


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the plain Parquet table at `path` with `df` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_once(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write `df` as Parquet with a `_SUCCESS` marker. No-op if the marker already exists."""
    if not folders.is_complete(df.sparkSession, path):
        # Some clusters disable the marker or use dynamic partition overwrite by default.
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer = writer.option("partitionOverwriteMode", "static")
        writer.mode("overwrite").parquet(path, partitionBy=list(partition_by) or None)


def _list_complete_folders(
    spark: SparkSession,
    folder: str,
    prefix: str,
    first: int = 0,
    last: float = math.inf,
) -> dict[int, str]:
    numbers = [
        n
        for n in folders.list_subfolder_numbers(spark, folder, prefix)
        if first <= n <= last
    ]
    paths = {
        number: folders.numbered_path(folder, prefix, number) for number in numbers
    }
    return {
        number: path
        for number, path in paths.items()
        if folders.is_complete(spark, path)
    }


def _is_not_deleted() -> Column:
    return ~F.col("_withdrawn").eqNullSafe(True)


def _cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    return df.select(
        [F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(schema)]
    )


def _read_or_empty(
    spark: SparkSession, schema: str, paths: Collection[str]
) -> DataFrame:
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    null_columns = [
        F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(null_columns).limit(0)
