"""Batched NumPy processing of daily series, for computations that are slow as SQL expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import DAILY_KEYS, SERIES_KEYS


class SeriesBatch(NamedTuple):
    """Complete series concatenated into flat arrays, each sorted by date, with offsets in `starts`."""

    day_number: np.ndarray
    sales: np.ndarray
    starts: np.ndarray


# Each output row's series index within the batch, and the output columns by name.
BatchResult = tuple[np.ndarray, dict[str, np.ndarray]]


def map_series(
    daily_df: DataFrame, func: Callable[[SeriesBatch], BatchResult], schema: str
) -> DataFrame:
    """Apply `func` to all series of a daily table, returning store, item and its output columns.

    Unlike a grouped map this makes one call per Arrow batch, not one per series. NaN becomes null.
    """

    def process_batch(records: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
        batch = SeriesBatch(
            records["day"].to_numpy(), records["sales"].to_numpy(), starts
        )
        series_indices, columns = func(batch)
        key_arrays = {
            name: records[name].take(starts[series_indices]) for name in SERIES_KEYS
        }
        value_arrays = {
            name: pa.array(values, from_pandas=True) for name, values in columns.items()
        }
        return pa.record_batch(key_arrays | value_arrays)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            records = pa.concat_batches([*pending, batch])
            starts = np.flatnonzero(records["place"].to_numpy() == 1)
            if len(starts) > 1:
                yield process_batch(records[: starts[-1]], starts[:-1])
            pending = [records[starts[-1] :]]
        for records in pending:
            yield process_batch(records, np.array([0]))

    # Unlike `repartition`, a window reuses existing partitioning that already co-locates each series.
    row_number = F.row_number().over(Window.partitionBy(*SERIES_KEYS).orderBy("date"))
    sorted_df = daily_df.withColumn("place", row_number).sortWithinPartitions(
        *DAILY_KEYS
    )
    return sorted_df.select(
        *SERIES_KEYS, "place", F.unix_date("date").alias("day"), "sales"
    ).mapInArrow(process_partition, f"store bigint, item bigint, {schema}")
