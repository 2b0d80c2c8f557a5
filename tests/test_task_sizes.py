"""Tests that a larger history increases the number of tasks rather than their size."""

import re

import pytest
from shelfcast.operators import daily
from shelfcast.operators.daily import deduplicate_daily_sales, deduplicate_by_series
from shelfcast.operators.series import CHUNK_ROWS
from shelfcast.sources.tables import HISTORY
from tests.support import make_history_df, get_physical_plan, series, to_sorted_tuples


@pytest.fixture(scope="module")
def n_days(spark, awkward_dir):
    return deduplicate_daily_sales(HISTORY.read(spark, awkward_dir)).count()


def test_only_oversized_series_bypasses_size_based_repartitioning(spark, monkeypatch):
    hot_rows = [
        row for n in range(CHUNK_ROWS) for row in series(7, 7, [n, None, n + 1])
    ]
    normal_rows = [row for item in range(20) for row in series(1, item, range(50))]
    history = make_history_df(
        spark, [*hot_rows, *normal_rows, *series(1, 3, [9]), *series(None, 3, [9])]
    )
    expected = to_sorted_tuples(deduplicate_daily_sales(history))
    bypassed_keys = set()

    def keep_latest_spy(df, *args, keep_latest=daily.keep_latest):
        if "REPARTITION_BY_NUM" not in get_physical_plan(df):
            bypassed_keys.update(to_sorted_tuples(df, "store", "item"))
        return keep_latest(df, *args)

    monkeypatch.setattr("shelfcast.session.TASK_ROWS", 2000)
    monkeypatch.setattr(daily, "keep_latest", keep_latest_spy)
    assert to_sorted_tuples(deduplicate_by_series(history)) == expected
    assert bypassed_keys == {(7, 7)}
