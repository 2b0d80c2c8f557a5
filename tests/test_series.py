"""Tests for lag features, tail lags and train/validation splits on small, hand-computed cases."""

import datetime

import pytest
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEYS, PanelSpec, feature_names, lag_names
from shelfcast.operators.accuracy import (
    compute_fallback_errors,
    aggregate_series_errors,
    aggregate_errors,
    score_with_lag_mean,
    series_error_stats,
)
from shelfcast.operators.baseline import summarise_series
from shelfcast.operators.daily import deduplicate_by_series
from shelfcast.operators.features import (
    add_calendar_features,
    build_examples,
    select_features,
    with_latest_lags,
)
from shelfcast.operators.holdout import positional_split, compute_training_size
from shelfcast.operators.quantiles import global_median
from shelfcast.operators.series import (
    has_long_series,
    get_tail_lags,
    add_lag_features,
    collect_series_arrays,
    compute_series_lags,
)
from shelfcast.sources.tables import HISTORY
from tests.support import (
    assert_same_rows,
    day,
    make_history_df,
    series,
    table,
    to_sorted_tuples,
)

RAMP = [float(n) for n in range(1, 41)]
LAG_COLUMNS = lag_names()


def test_examples_start_at_31st_row_of_series(spark):
    rows = to_sorted_tuples(
        build_examples(make_history_df(spark, series(1, 1, RAMP))), "date", *LAG_COLUMNS
    )
    assert len(rows) == 10
    assert (rows[0], rows[-1]) == ((day(30), 30, 24, 1), (day(39), 39, 33, 10))


def test_lags_count_rows_not_days(spark):
    rows = [row for row in series(1, 1, RAMP) if row[-1] != 35]
    examples = build_examples(make_history_df(spark, rows))
    assert to_sorted_tuples(examples.filter("sales = 36"), *LAG_COLUMNS) == [
        (34, 28, 5)
    ]


def test_split_excludes_rows_with_null_lag_or_label(spark):
    sales = [None if value in (3, 40) else value for value in RAMP]
    split = positional_split(make_history_df(spark, series(1, 1, sales)))
    assert [row[0] for row in to_sorted_tuples(split.labelled, "sales")] == [
        31,
        32,
        34,
        35,
        36,
        37,
        38,
        39,
    ]
    assert (split.n_train, split.n_validation, split.n_set_aside) == (7, 1, 1)
    assert to_sorted_tuples(split.set_aside, "date") == [(day(39),)]


def test_short_and_unknown_series_impute_lags_with_median(spark):
    history = make_history_df(
        spark, series(1, 1, RAMP) + series(1, 2, [100.0 + n for n in range(1, 7)])
    )
    requests = table(
        spark, "store bigint, item bigint", [(1, 1), (1, 2), (9, 9), (None, 1)]
    )
    assert to_sorted_tuples(
        with_latest_lags(requests, history), *SERIES_KEYS, *LAG_COLUMNS, "n_filled"
    ) == [
        (1, 1, 40, 34, 11, 0),
        (1, 2, 106, 23.5, 23.5, 2),
        (9, 9, 23.5, 23.5, 23.5, 3),
        (None, 1, 23.5, 23.5, 23.5, 3),
    ]


def test_null_key_rows_count_in_median_but_yield_no_examples(spark):
    history = make_history_df(spark, series(1, 1, RAMP) + series(None, 1, [100.0] * 40))
    assert global_median(history) == 70
    assert build_examples(history).count() == 10


def test_holdout_takes_last_keys_not_latest_dates(spark):
    rows = [row for store in range(10, 0, -1) for row in series(store, 1, RAMP)]
    split = positional_split(make_history_df(spark, rows))
    assert to_sorted_tuples(split.validation, "store", "row_pos") == [
        (10, n) for n in range(90, 100)
    ]
    assert select_features(split.train).columns == [*feature_names(), "sales"]


def test_training_size_avoids_floating_point_error():
    assert [compute_training_size(n, 0.9) for n in (0, 1, 9, 10)] == [0, 0, 8, 9]
    assert compute_training_size(100, 0.57) == 57


def test_week_starts_on_monday(spark):
    dates = [
        (datetime.date(2023, 12, 31),),
        (day(0),),
        (datetime.date(2024, 2, 29),),
        (None,),
    ]
    assert to_sorted_tuples(
        add_calendar_features(table(spark, "date date", dates)).drop("date")
    ) == [
        (2023, 12, 31, 6),
        (2024, 1, 1, 0),
        (2024, 2, 29, 3),
        (None, None, None, None),
    ]


def test_supports_custom_column_names_and_lags(spark):
    rows = [("a", day(n), float(n), n) for n in range(4)]
    df = table(spark, "shop string, on date, units double, line int", rows)
    lagged = add_lag_features(df, [2], PanelSpec(("shop",), "on", "units", "line"))
    assert to_sorted_tuples(lagged, "units", "lag_2") == [
        (0, None),
        (1, None),
        (2, 0),
        (3, 1),
    ]


@pytest.mark.parametrize("piece_rows", [30, 31, 170])
def test_chunking_long_series_preserves_results(spark, awkward_dir, piece_rows):
    history = HISTORY.read(spark, awkward_dir)
    assert_same_rows(
        compute_series_lags(history, piece_rows=piece_rows),
        compute_series_lags(history),
    )
    assert_same_rows(
        collect_series_arrays(history, piece_rows=piece_rows),
        collect_series_arrays(history),
    )


@pytest.mark.parametrize(("fraction", "run_rows"), [(0.9, 7), (0.35, 1), (0.5, 100)])
def test_summary_holdout_matches_positional_split(
    spark, awkward_dir, fraction, run_rows
):
    history = HISTORY.read(spark, awkward_dir)
    summary = summarise_series(history, fraction, run_rows=run_rows)
    scored_holdout = score_with_lag_mean(positional_split(history, fraction).validation)
    stats = summary.filter("n_errors > 0").withColumnRenamed("n_errors", "n_rows")
    assert_same_rows(
        stats.select(*SERIES_KEYS, "n_rows", "rmse", "mae"),
        series_error_stats(scored_holdout),
    )
    assert_same_rows(summary.select(*SERIES_KEYS, *LAG_COLUMNS), get_tail_lags(history))


def test_per_series_pooled_and_fallback_error_metrics(spark):
    errors = [(1, 1, 3.0), (1, 1, -4.0), (2, 1, 1.0), (2, 1, -1.0), (2, 1, 1.0)]
    scored = table(spark, "store bigint, item bigint, y_true double", errors)
    scored = scored.withColumn("y_pred", F.lit(0.0))
    stats = series_error_stats(scored)
    assert to_sorted_tuples(stats, "rmse", "mae") == [
        (1, 1),
        pytest.approx((3.535534, 3.5)),
    ]
    assert to_sorted_tuples(aggregate_errors(scored)) == [
        pytest.approx((5, 2.366432, 2))
    ]
    assert to_sorted_tuples(aggregate_series_errors(stats)) == [
        pytest.approx((5, 2, 2.366432, 2))
    ]
    assert compute_fallback_errors(stats) == pytest.approx(
        {"rmse": 2.267767, "mae": 2.25}
    )


def test_long_series_scan_is_cached_per_dataframe(spark, monkeypatch):
    history = make_history_df(spark, series(1, 1, [1.0, 2.0, 3.0]))
    assert has_long_series(history, piece_rows=2)
    assert not has_long_series(history.limit(0), piece_rows=2)

    monkeypatch.delattr("shelfcast.operators.series.series_sizes")
    assert not has_long_series(history, piece_rows=3)
    assert (
        add_lag_features(history).count() == deduplicate_by_series(history).count() == 3
    )
