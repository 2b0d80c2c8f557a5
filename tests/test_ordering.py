"""Tests for row numbering, running totals and medians against plain Python references."""

import statistics
from itertools import accumulate

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.operators.ordering import (
    take_first_ordered,
    number_rows,
    compute_run_offsets,
    add_running_totals,
)
from shelfcast.operators.quantiles import compute_medians
from tests.support import table, to_sorted_tuples

few_examples = settings(max_examples=4, deadline=None, database=None, derandomize=True)
values = st.lists(st.none() | st.integers(-3, 6), min_size=5, max_size=40)


@few_examples
@example([])
@given(values)
def test_row_numbers_follow_sort_order_with_nulls_last(spark, keys):
    df = table(spark, "line int, key int", enumerate(keys))
    numbered = number_rows(df, ["key", "line"], skip=F.col("key").eqNullSafe(0))
    sort_keys = sorted(
        (key is None, key, line) for line, key in enumerate(keys) if key != 0
    )
    positions = {line: position for position, (_, _, line) in enumerate(sort_keys)}
    expected = [(line, positions.get(line)) for line in range(len(keys))]
    assert to_sorted_tuples(numbered.rows, "line", "row_pos") == expected
    assert (numbered.n_numbered, numbered.n_skipped) == (len(sort_keys), keys.count(0))


@few_examples
@given(st.lists(st.integers(0, 2**40), min_size=5, max_size=30))
def test_run_offsets_are_prefix_sums_of_run_sizes(spark, sizes):
    runs = compute_run_offsets(
        table(spark, "run int, size bigint", enumerate(sizes)), ["run"], "size"
    )
    assert to_sorted_tuples(runs.rows, "run", "row_pos") == list(
        enumerate(accumulate(sizes[:-1], initial=0))
    )
    assert runs.n_numbered == sum(sizes)


def test_running_totals_span_range_partitions_of_hot_key(spark):
    groups = {"a": range(3), "hot": range(200), "z": range(1)}
    df = table(
        spark, "name string, n int", [(g, n) for g, ns in groups.items() for n in ns]
    )
    totals = add_running_totals(df, ["name"], ["n"], {"n": F.col("n")})
    assert to_sorted_tuples(totals, "name", "n", "running_n", "total_n") == [
        (name, n, sum(range(n + 1)), sum(ns)) for name, ns in groups.items() for n in ns
    ]


@few_examples
@example([None])
@example([1, 2, 3, 4])
@given(values)
def test_medians_are_exact_for_small_and_large_histograms(spark, numbers):
    df = table(spark, "x double", [(number,) for number in numbers])
    non_null = [number for number in numbers if number is not None]
    expected = {"x": statistics.median(non_null) if non_null else None}
    assert compute_medians(df, ["x"]) == expected
    assert compute_medians(df, ["x"], small_histogram=0) == expected


def test_take_first_ordered_returns_first_n_rows(spark):
    df = spark.range(3000).select((2**60 - 7 * F.col("id")).alias("row_seq"))
    for count in (40, 5000):
        expected = [
            (row_seq, n) for n, (row_seq,) in enumerate(to_sorted_tuples(df)[:count])
        ]
        assert to_sorted_tuples(take_first_ordered(df, count)) == expected
