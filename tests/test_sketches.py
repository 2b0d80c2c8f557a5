"""Tests comparing sketch estimates with exact values, on enough rows to force approximation."""

import numpy as np
import pytest

from shelfcast.operators.sketches import estimate_error_quantiles
from shelfcast.plans.backtests import approx_error_quantiles
from shelfcast.plans.features_sql import TRAINING_MATRIX
from shelfcast.plans.profiling import approx_active_series, approx_sales_quantiles
from shelfcast.sources.tables import HISTORY
from tests.support import run_duckdb_query


@pytest.fixture(scope="module")
def history(spark):
    return spark.range(0, 150_000, 1, 4).selectExpr(
        "id AS row_seq",
        "CASE WHEN id % 97 > 0 THEN date_add(DATE '2023-11-20', CAST(id % 89 AS int)) END AS date",
        "CASE WHEN id = 5 THEN 99 WHEN id % 3 = 0 THEN 7 ELSE nullif(id % 5, 0) END AS store",
        "nullif(id % 20011, 3) AS item",
        "CAST(nullif(pmod(hash(id), 5000) - 50, 17) / 4 AS double) AS sales",
    )


@pytest.fixture(scope="module")
def data_dir(history, tmp_path_factory):
    base_dir = str(tmp_path_factory.mktemp("sketched"))
    history.write.parquet(HISTORY.path(base_dir))
    return base_dir


def assert_within_rank_error(values, estimate, percent, rank_error):
    assert np.isclose(values, estimate, rtol=0, atol=1e-9).any()
    assert (values < estimate - 1e-9).mean() <= percent / 100 + rank_error
    assert (values <= estimate + 1e-9).mean() >= percent / 100 - rank_error


def test_sales_quantiles_are_within_rank_error(spark, history, data_dir):
    pdf = history.toPandas().dropna(subset="sales")
    estimates = approx_sales_quantiles(spark, data_dir).collect()
    assert len(estimates) == 6 * (pdf.store.nunique() + 1)
    for row in estimates:
        values = (
            pdf.sales if row.level == "chain" else pdf.sales[pdf.store == row.store]
        )
        assert row.n_values == len(values)
        assert_within_rank_error(values, row.sales, row.percent, 0.001)


def test_error_quantiles_are_within_rank_error(history):
    errors = history.selectExpr("1 AS item", "sales AS error").dropna()
    values = errors.toPandas().error
    for row in estimate_error_quantiles(errors).collect():
        assert_within_rank_error(values, row.error, row.percent, 0.005)


def test_error_quantiles_pool_all_examples_per_item(spark, awkward_dir):
    pdf = run_duckdb_query(TRAINING_MATRIX, awkward_dir).to_pandas()
    errors = pdf.sales - (pdf.lag_1 + pdf.lag_7 + pdf.lag_30) / 3
    estimates = approx_error_quantiles(spark, awkward_dir).collect()
    assert len(estimates) == 4 * pdf["item"].nunique()
    for row in estimates:
        assert row.n_errors == (pdf["item"] == row.item).sum()
        assert_within_rank_error(
            errors[pdf["item"] == row.item], row.error, row.percent, 0.005
        )


def test_active_counts_are_within_five_percent(spark, history, data_dir):
    pdf = history.toPandas().dropna().query("sales > 0")
    dates = pdf.date.astype(str)
    estimates = approx_active_series(spark, data_dir).collect()
    assert sorted(row.level for row in estimates) == ["all"] + 4 * ["month"] + 2 * [
        "year"
    ]
    for row in estimates:
        period_prefix = str(row.period_start)[
            : {"all": 0, "year": 4, "month": 7}[row.level]
        ]
        keys = pdf.loc[dates.str.startswith(period_prefix), ["store", "item"]]
        assert row.n_rows == len(keys)
        exact_counts = len(keys.drop_duplicates()), *keys.nunique()
        assert (row.n_series, row.n_stores, row.n_items) == pytest.approx(
            exact_counts, rel=0.05
        )
