"""Tests for partitioning blocks of training rows across tasks."""

import numpy as np
from pyspark.sql import functions as F

from shelfcast.forest.blocks import pack_blocks, profile_rows, unpack_blocks
from shelfcast.forest.codes import RankEncoding
from shelfcast.forest.likeness import fit_space_filling_curve
from tests.test_forest import make_rows


def test_adjacent_blocks_are_colocated_in_balanced_partitions(spark, monkeypatch):
    monkeypatch.setattr("shelfcast.forest.blocks.BLOCK_ROWS", 100)
    train_df = spark.range(16_000).selectExpr(
        "double(id) AS level", "double(id) AS sales"
    )
    packed_df = pack_blocks(train_df, profile_rows(train_df), most_codes=0).packed
    packed_table = packed_df.withColumn("task", F.spark_partition_id()).toArrow()
    levels = [
        block[0] for block in unpack_blocks(packed_table["packed"], RankEncoding(), 2)
    ]
    assert sorted(np.concatenate(levels)) == list(range(16_000))

    partition_ids = packed_table["task"].to_numpy()
    partition_ids_by_level = partition_ids[np.argsort(list(map(min, levels)))]
    assert np.count_nonzero(np.diff(partition_ids_by_level)) < len(partition_ids) / 4
    rows_per_partition = np.bincount(partition_ids, list(map(len, levels)))
    assert rows_per_partition.max() < 1.2 * rows_per_partition.min()


def test_rank_encoding_preserves_curve_order():
    matrix = make_rows(3000).to_numpy().T.copy()
    curve = fit_space_filling_curve(matrix)
    encoding = RankEncoding([np.unique(column) for column in matrix])
    codes = encoding.encode(matrix)
    assert np.array_equal(curve.places(codes, encoding), curve.places(matrix))
    assert np.array_equal(curve.grouped(codes, encoding), curve.grouped(matrix))
