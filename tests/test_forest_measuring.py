"""Tests that optimized block statistics match those computed directly from the rows."""

import numpy as np
import pytest

from shelfcast.forest import measuring
from shelfcast.forest.likeness import GROUP_ROWS
from tests.test_forest import make_rows, build_frontier


def assert_split_stats_match(blocks, frontier, encoding, rows_by_slot):
    thresholds = frontier.nodes["draws"]
    running_ranges = measuring.init_ranges(frontier)
    encoded_thresholds = encoding.encode(thresholds.T).T
    stats = np.zeros((4, len(thresholds), len(blocks[0])))
    for block in blocks:
        for slots, block_stats in measuring.compute_block_stats(
            block, frontier, encoded_thresholds, encoding, running_ranges
        ):
            stats[:2, slots] = block_stats[:2]
            stats[2:, slots] += block_stats[2:]
    for node_rows, node_thresholds, (mins, maxs, counts, sums) in zip(
        rows_by_slot, thresholds, stats.swapaxes(0, 1)
    ):
        left_masks = node_rows <= [*node_thresholds, np.inf]
        is_varying = np.append(np.ptp(node_rows[:, :-1], axis=0) > 0, True)
        assert np.array_equal(
            [mins, maxs], [node_rows.min(axis=0), node_rows.max(axis=0)]
        )
        assert np.array_equal(counts[is_varying], left_masks.sum(axis=0)[is_varying])
        assert sums[is_varying] == pytest.approx(
            (node_rows[:, -1] @ left_masks)[is_varying], rel=1e-11
        )


def test_full_row_groups_are_aggregated_without_per_threshold_masks(spark, monkeypatch):
    mask_counts = []

    def sum_targets_spy(groups, masks, target, original=measuring._sum_targets):
        mask_counts.append(len(masks))
        return original(groups, masks, target)

    monkeypatch.setattr(measuring, "_sum_targets", sum_targets_spy)
    monkeypatch.setattr(measuring, "_MASKS_PER_TALLY", 0)
    block, *frontier_args = build_frontier(spark, make_rows(5003), 0, coded=True)
    assert_split_stats_match([block], *frontier_args)
    assert mask_counts == [0]


@pytest.mark.parametrize("coded", [True, False])
def test_ranges_accumulate_across_blocks_in_row_and_mask_paths(
    spark, monkeypatch, coded
):
    block, *frontier_args = build_frontier(
        spark, make_rows(5003).sort_values("level"), 7, coded
    )
    monkeypatch.setattr(measuring, "_MASKS_PER_TALLY", 0)
    for sparse_threshold in (0, 48, GROUP_ROWS):
        monkeypatch.setattr(measuring, "_THIN_ROWS", sparse_threshold)
        assert_split_stats_match(np.hsplit(block, [1, 700, 3000]), *frontier_args)


@pytest.mark.parametrize("unit", [0.25, 0.1, 1e-60, 2.0**200, 1 + 2.0**-30, 40_001.0])
def test_masked_sums_preserve_double_precision(unit):
    rng = np.random.default_rng(3)
    target = unit * rng.integers(0, 200, (6, GROUP_ROWS))
    groups = rng.integers(0, 6, 2000)
    masks = rng.random((2000, GROUP_ROWS)) < 0.7
    actual = measuring._sum_targets(
        groups, measuring._pack_masks(masks), target.ravel()
    )
    assert actual == pytest.approx(
        (target[groups] * masks).sum(axis=1), rel=1e-13, abs=0
    )


@pytest.mark.parametrize("unit", [0.0, 0.25, 1.0])
def test_integer_and_quarter_unit_targets_sum_exactly_without_lookup_tables(
    monkeypatch, unit
):
    monkeypatch.setattr(measuring, "_sum_by_tables", None)
    rng = np.random.default_rng(4)
    target = unit * rng.integers(-16, 5000, (6, GROUP_ROWS))
    groups = rng.choice([0, 2, 5], 4000)
    masks = rng.random((4000, GROUP_ROWS)) < 0.5
    actual = measuring._sum_targets(
        groups, measuring._pack_masks(masks), target.ravel()
    )
    assert np.array_equal(actual, (target[groups] * masks).sum(axis=1))


@pytest.mark.parametrize(
    ("dtype", "top", "n_limits"),
    [
        ("u1", 255, 256),
        ("u2", 3000, 1024),
        ("u2", 900, 100),
        ("u4", 10**6, 700),
        ("f8", 500, 63),
    ],
)
def test_many_thresholds_are_evaluated_without_rescanning_rows(
    monkeypatch, dtype, top, n_limits
):
    monkeypatch.setattr(measuring._RowGroups, "passing", None)
    rng = np.random.default_rng(6)
    values = rng.integers(0, top + 1, (16, GROUP_ROWS)).astype(dtype)
    thresholds = np.sort(rng.choice(top + 1, n_limits, replace=False)).astype(dtype)
    groups, threshold_indices = rng.integers(0, [[16], [n_limits]], (2, 7 * n_limits))
    actual = measuring._RowGroups(values.reshape(1, -1)).at_most(
        0, groups, thresholds, threshold_indices
    )
    assert np.array_equal(
        actual,
        measuring._pack_masks(values[groups] <= thresholds[threshold_indices, None]),
    )
