"""Bin-pack tokenised documents into as few training sequences as possible.

The corpus is packed globally, so no capacity is wasted at shard boundaries. The packing plan is
computed from a histogram of piece lengths, which has at most `capacity` rows. The plan is expressed
as slot ranges, and each piece is assigned to a slot by its rank.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.bin_plan import plan_bins
from shelfcast.llm.text import wrap_in_struct
from shelfcast.operators.ordering import number_rows
from shelfcast.sources.scratch import materialize, releasing_scratch

_SLOT_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("length", "first", "end", "each", "sequence", "offset")
    ]
    + [("by_reduction", pa.bool_())]
)


@releasing_scratch
def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each piece a `sequence_id`, an `offset` in that sequence and a `by_reduction` flag.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`; other lengths are
    rejected. Extra columns are passed through, but the three output columns overwrite any with the
    same name. Sequence ids and offsets are contiguous from 0. Pieces of equal length are assigned
    slots in `doc_id`, `piece` order with nulls last, and duplicate rows each get their own slot.
    Empty input returns an empty DataFrame.
    """
    sort_cols = ["length", "doc_id", "piece"]
    pieces = materialize(
        wrap_in_struct(pieces.drop("sequence_id", "offset", "by_reduction"), *sort_cols)
    )
    length_counts = (
        pieces.groupBy(F.coalesce("length", F.lit(0))).count().limit(capacity + 1)
    )
    slots = pa.Table.from_pylist(
        list(_iter_slot_ranges(dict(length_counts.collect()), capacity)), _SLOT_SCHEMA
    )

    # Safe to broadcast: the number of slot ranges is bounded by capacity, not by the piece count.
    slots = F.broadcast(pieces.sparkSession.createDataFrame(slots))
    rank = F.col("row_pos") - F.col("first")
    return (
        number_rows(pieces, sort_cols)
        .rows.join(slots, "length")
        .filter((rank >= 0) & (F.col("row_pos") < F.col("end")))
        .select(
            "row.*",
            F.expr("sequence + (row_pos - first) DIV each").alias("sequence_id"),
            (F.col("offset") + rank % F.col("each") * F.col("length")).alias("offset"),
            "by_reduction",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the pieces' `ids` into one row per sequence, with `doc_ids` and `offsets`."""
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _iter_slot_ranges(histogram: Mapping[int, int], capacity: int) -> Iterator[dict]:
    """Yield `_SLOT_SCHEMA` rows mapping ranks [`first`, `end`) to slots, `each` per sequence."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(lengths, accumulate((histogram[n] for n in lengths), initial=0))
    )
    reduction_bins, fitted_bins = plan_bins(histogram, capacity)
    sequence_id = 0
    for group_idx, bin_group in enumerate([*reduction_bins, *fitted_bins]):
        offset = 0
        for length, per_bin in bin_group.runs:
            first_rank = next_rank[length]
            next_rank[length] += per_bin * bin_group.count
            row = (
                length,
                first_rank,
                next_rank[length],
                per_bin,
                sequence_id,
                offset,
                group_idx < len(reduction_bins),
            )
            yield dict(zip(_SLOT_SCHEMA.names, row))
            offset += per_bin * length
        sequence_id += bin_group.count
