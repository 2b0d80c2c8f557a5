"""Pack training rows into blocks: Spark rows that each hold a matrix of encoded values.

Training scans the data dozens of times. Packing lets Spark cache, shuffle and transfer it to Python
as a few byte arrays instead of row by row. Similar rows are clustered into the same block, so each
block reaches only a small part of a tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import TrainingError
from shelfcast.forest.codes import RankEncoding
from shelfcast.forest.likeness import fit_space_filling_curve
from shelfcast.session import get_parallelism

BLOCK_ROWS = 1 << 16

_MIN_PARTITIONS = 4
_ROWS_PER_PARTITION = 1 << 23
_RUNS_PER_PARTITION = 8
_SAMPLE_ROWS = 1 << 16
_SORT_BUFFER_ROWS = 1 << 19


@dataclass(frozen=True)
class DataProfile:
    """Training data statistics from a single aggregation. The last column is the target."""

    n_rows: int
    checksum: int
    low: tuple[float, ...]
    high: tuple[float, ...]


@dataclass(frozen=True)
class PackedBlocks:
    """Training rows in a binary `packed` column, with the distinct values for `RankEncoding`."""

    packed: DataFrame
    distinct: Broadcast[list[np.ndarray]]
    profile: DataProfile
    n_partitions: int


def choose_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return enough partitions to use all cores and cap each at about 170 MB of encoded rows."""
    return max(
        get_parallelism(spark), _MIN_PARTITIONS, math.ceil(n_rows / _ROWS_PER_PARTITION)
    )


def profile_rows(df: DataFrame) -> DataProfile:
    """Profile a DataFrame of doubles, raising if it is empty or has null or non-finite values."""
    columns = df.columns
    checksum = F.sum(F.xxhash64(*columns).cast("decimal(28, 0)"))
    column_stats = [
        F.array(*map(agg_func, columns)) for agg_func in (F.count, F.min, F.max)
    ]
    n_rows, checksum, counts, low, high = df.agg(
        F.count("*"), checksum, *column_stats
    ).first()
    if n_rows == 0:
        raise TrainingError(
            "nothing is left to train on: too few rows have sales and all lags"
        )
    invalid_columns = [
        name
        for name, count, *bounds in zip(columns, counts, low, high)
        if count < n_rows or not all(map(math.isfinite, bounds))
    ]
    if invalid_columns:
        raise TrainingError(
            f"missing or infinite training values in: {', '.join(invalid_columns)}"
        )
    return DataProfile(n_rows, int(checksum), tuple(low), tuple(high))


def pack_blocks(df: DataFrame, profile: DataProfile, most_codes: int) -> PackedBlocks:
    """Pack rows into blocks and distribute the blocks evenly across partitions.

    Each task emits one record per node it sees, so a few long tasks per core shuffle far less data
    than many short ones. With only a few blocks, clustering by locality is not worth the cost.
    """
    spark = df.sparkSession
    distinct_bc = spark.sparkContext.broadcast(_collect_distinct_values(df, most_codes))

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_column_blocks(batches, BLOCK_ROWS):
            yield pa.record_batch(
                {"packed": [RankEncoding(distinct_bc.value).encode(rows).tobytes()]}
            )

    n_partitions = choose_num_partitions(spark, profile.n_rows)
    n_blocks = math.ceil(profile.n_rows / BLOCK_ROWS)
    if n_blocks > _MIN_PARTITIONS:
        n_partitions = min(n_partitions, n_blocks)
        packed_df = _pack_by_locality(
            df, profile.n_rows, distinct_bc, n_blocks, n_partitions
        )
    else:
        packed_df = df.repartition(n_partitions).mapInArrow(to_blocks, "packed binary")
    return PackedBlocks(packed_df, distinct_bc, profile, n_partitions)


def iter_column_blocks(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[np.ndarray]:
    """Yield a partition as matrices of shape (columns, rows), up to `n_rows` rows at a time."""
    return _rebatch(map(_to_column_matrix, batches), n_rows)


def iter_packed_blocks(
    batches: Iterator[pa.RecordBatch], encoding: RankEncoding, n_columns: int
) -> Iterator[np.ndarray]:
    """Yield the deserialized blocks in a partition of `PackedBlocks.packed`."""
    for batch in batches:
        yield from unpack_blocks(batch["packed"], encoding, n_columns)


def unpack_blocks(
    packed: pa.Array | pa.ChunkedArray, encoding: RankEncoding, n_columns: int
) -> list[np.ndarray]:
    """Deserialize a binary column into matrices of shape (`n_columns`, rows)."""
    return [
        np.frombuffer(value.as_buffer(), encoding.dtype).reshape(n_columns, -1)
        for value in packed
    ]


def _pack_by_locality(
    df: DataFrame, n_rows: int, distinct_bc: Broadcast, n_blocks: int, n_partitions: int
) -> DataFrame:
    """Pack rows into blocks by range-bucketing their positions on a `SpaceFillingCurve`.

    The curve and the bucket boundaries are both estimated from a bounded sample.
    """
    sample = _to_column_matrix(
        df.sample(min(_SAMPLE_ROWS / n_rows, 0.25), seed=0).toArrow()
    )
    curve = fit_space_filling_curve(sample)
    n_columns = len(df.columns)
    boundaries = np.sort(curve.places(sample))[
        np.arange(1, n_blocks) * sample.shape[1] // n_blocks
    ]

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = RankEncoding(distinct_bc.value)
        for rows in map(
            encoding.encode, iter_column_blocks(batches, _SORT_BUFFER_ROWS)
        ):
            bucket_ids = boundaries.searchsorted(curve.places(rows, encoding)).astype(
                np.int32
            )
            order = np.argsort(
                bucket_ids.astype(np.min_scalar_type(n_blocks)), kind="stable"
            )
            buckets, starts = np.unique(bucket_ids[order], return_index=True)
            chunks = np.hsplit(rows.take(order, axis=1), starts[1:])
            yield pa.record_batch(
                {"stretch": buckets, "packed": [c.tobytes() for c in chunks]}
            )

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = RankEncoding(distinct_bc.value)
        keyed_chunks = (
            keyed_chunk
            for batch in batches
            for keyed_chunk in zip(
                batch["stretch"].to_pylist(),
                unpack_blocks(batch["packed"], encoding, n_columns),
            )
        )
        for _, bucket_chunks in groupby(keyed_chunks, itemgetter(0)):
            for block in _rebatch(map(itemgetter(1), bucket_chunks), 2 * BLOCK_ROWS):
                block = block.take(curve.grouped(block, encoding), axis=1)
                yield pa.record_batch({"packed": [block.tobytes()]})

    chunks_df = df.mapInArrow(assign_buckets, "stretch int, packed binary")
    # Adjacent buckets reach the same nodes, so assign them to partitions in contiguous runs.
    run_id = F.col("stretch") / max(1, n_blocks / (_RUNS_PER_PARTITION * n_partitions))
    partitioned_df = chunks_df.repartitionById(
        n_partitions, run_id.cast("int")
    ).sortWithinPartitions("stretch")
    return partitioned_df.mapInArrow(to_blocks, "packed binary")


def _to_column_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.array([column.to_numpy() for column in rows.columns])


def _rebatch(chunks: Iterable[np.ndarray], n_rows: int) -> Iterator[np.ndarray]:
    """Regroup chunks into matrices of `n_rows` rows each. The last one may be smaller."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += chunk.shape[1]
        while n_buffered >= n_rows:
            batch, remainder = np.hsplit(np.hstack(buffer), [n_rows])
            buffer = [remainder.copy()]
            n_buffered = n_buffered - n_rows
            yield batch
    if n_buffered:
        yield np.hstack(buffer)


def _collect_distinct_values(df: DataFrame, most_codes: int) -> list[np.ndarray]:
    """Return each column's sorted distinct values, or [] if the total is too large to broadcast."""
    exploded_df = df.select(F.posexplode(F.array(*df.columns)).alias("column", "value"))
    distinct_table = exploded_df.distinct().limit(most_codes + 1).toArrow()
    if distinct_table.num_rows > most_codes:
        return []
    column_ids = distinct_table["column"].to_numpy()
    values = distinct_table["value"].to_numpy()
    return [np.unique(values[column_ids == i]) for i in range(len(df.columns))]
