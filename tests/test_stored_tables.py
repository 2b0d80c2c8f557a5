"""Tests for stored tables and their jobs under crashes, retries and out-of-order data."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfcast.columns import DAILY_KEYS
from shelfcast.operators.daily import (
    add_null_report_columns,
    deduplicate_daily_sales,
    lags_by_row,
)
from shelfcast.operators.joins import split_by_bloom_filter
from shelfcast.plans import refresh, refresh_sql
from shelfcast.session import run_concurrently
from shelfcast.sources.folders import exists
from shelfcast.sources.scratch import (
    materialize,
    releasing_scratch,
    scratch_scope,
    create_temp_folder,
)
from shelfcast.sources.stored import AppendTable, KeyedTable
from shelfcast.sources.tables import HISTORY, REPORTS, REQUESTS, STOCK_COUNTS
from shelfcast.streaming import replay_sql
from shelfcast.streaming.intake import open_intake_table, ingest_sales_files
from tests.support import (
    assert_same_rows,
    day,
    make_history_df,
    timestamp_at_hour,
    get_physical_plan,
    series,
    setting,
    run_duckdb_query,
    table,
    to_sorted_tuples,
    write_upload,
)

SCHEMA = "key int, stamp int, text string"


class FileStreamSource:
    """A directory that tests append Parquet rows to, and the stream that reads it."""

    def __init__(self, spark, base_dir, kind):
        (base_dir / kind.name).mkdir()
        self.spark = spark
        self.path = str(base_dir / kind.name)
        self.kind = kind
        self.stream = kind.stream(spark, self.path)

    def drop(self, *rows):
        table(self.spark, self.kind.schema, rows).write.mode("append").parquet(
            self.path
        )


def crash_before_checkpoint_commit(job):
    """Let the next micro-batch write its tables, then fail before Spark commits it to the checkpoint."""

    def apply_and_fail(batch, version):
        job.apply_batch(batch, version)
        raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(job, apply_batch=apply_and_fail).catch_up()


@pytest.mark.parametrize("most_changes", [2, 64])
def test_merge_inserts_updates_and_deletes(spark, tmp_path, most_changes):
    target = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], ["stamp"], most_changes)
    assert not target.exists() and to_sorted_tuples(target.read()) == []
    initial_rows = [(1, 5, "a"), (2, 5, "b"), (3, None, "c"), (4, 5, "d")]
    target.create(table(spark, SCHEMA, initial_rows))
    target.merge(
        table(spark, SCHEMA, [(1, 4, "older"), (2, 6, "newer"), (5, 1, "new")])
    )
    target.merge(
        table(spark, SCHEMA, [(3, 0, "dated"), (4, 9, None)]),
        withdraw=F.col("key") == 4,
    )
    target.merge(table(spark, SCHEMA, [(2, 5, "older"), (5, 1, "again")]))
    target.create(table(spark, SCHEMA, []))
    assert to_sorted_tuples(target.read()) == [
        (1, 5, "a"),
        (2, 6, "newer"),
        (3, 0, "dated"),
        (5, 1, "again"),
    ]
    assert to_sorted_tuples(target.read(version=0)) == initial_rows


def test_merge_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    def get_partitions(paths):
        return {
            part for path in paths for part in str(path).split("/") if "period=" in part
        }

    target = refresh.open_daily_table(spark, str(tmp_path))
    target.create(
        add_null_report_columns(make_history_df(spark, series(1, 1, [1.0] * 300)))
    )
    updates = [
        (1, timestamp_at_hour(1), day(3), 1, 1, 7.0),
        (2, timestamp_at_hour(1), day(300), 1, 1, 8.0),
    ]
    affected_periods = target.merge(table(spark, REPORTS.schema, updates)).periods
    expected = [(day(n), {3: 7, 300: 8}.get(n, 1)) for n in range(301)]

    unaffected_df = target.read(
        periods=target.periods_of(target.read()) - affected_periods
    )
    assert len(
        get_partitions(unaffected_df.inputFiles())
    ) > 8 and "Exchange" not in get_physical_plan(unaffected_df)
    assert (
        len(get_partitions(target.read(periods=affected_periods).inputFiles()))
        == len(affected_periods)
        == 2
    )
    assert to_sorted_tuples(target.read(), "date", "sales") == expected
    target.compact()
    assert len(get_partitions((tmp_path / "snapshot-000001").iterdir())) == 2
    assert to_sorted_tuples(target.read(), "date", "sales") == expected


def test_fully_deleted_partition_stays_empty_after_compaction(spark, tmp_path):
    target = KeyedTable(
        spark, str(tmp_path), "date date", ["date"], most_changes=1, dated_by="date"
    )
    target.create(table(spark, "date date", [(day(0),), (day(99),)]))
    target.merge(table(spark, "date date", [(day(0),)]), withdraw=True)
    assert to_sorted_tuples(target.read()) == [(day(99),)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates, non_matches = split_by_bloom_filter(
        spark.range(50_000), spark.range(0, 50_000, 100), ["id"]
    )
    assert non_matches.filter("id % 100 = 0").isEmpty()
    assert 500 <= candidates.count() == 50_000 - non_matches.count() < 510


def test_uncommitted_merge_is_ignored_and_can_be_retried(spark, tmp_path):
    target = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    target.merge(table(spark, SCHEMA, [(1, 1, "whole")]))
    target.merge(table(spark, SCHEMA, [(1, 2, "torn"), (2, 2, "torn")]))
    (tmp_path / "changes-000002" / "_SUCCESS").unlink()
    assert to_sorted_tuples(target.read()) == [(1, 1, "whole")]
    target.merge(table(spark, SCHEMA, [(1, 2, "redone")]))
    assert to_sorted_tuples(target.read()) == [(1, 2, "redone")]


def test_append_is_idempotent_with_success_markers_disabled(spark, tmp_path):
    target = AppendTable(spark, str(tmp_path), SCHEMA)
    with setting(spark, "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"):
        for batch_id in (1, 2, 2):
            target.append(table(spark, SCHEMA, [(batch_id, 0, "x")]), batch_id)
    assert to_sorted_tuples(target.read(), "key") == [(1,), (2,)]


def test_scratch_directories_are_deleted_on_scope_exit(spark):
    unscoped_dir = create_temp_folder(spark, "test")
    with scratch_scope():
        (scoped_dir,) = run_concurrently(
            spark, lambda: create_temp_folder(spark, "test")
        )
        assert exists(spark, scoped_dir)
    assert exists(spark, unscoped_dir) and not exists(spark, scoped_dir)


def test_releasing_scratch_deletes_intermediates_and_keeps_result(spark):
    intermediates = []

    @releasing_scratch
    def job():
        intermediates.append(materialize(spark.range(3)))
        return intermediates[0].filter("id > 0")

    assert to_sorted_tuples(job()) == [(1,), (2,)]
    assert not any(exists(spark, path) for path in intermediates[0].inputFiles())


def test_out_of_order_and_replayed_reports_match_full_rebuild(
    spark, awkward_dir, tmp_path
):
    history = HISTORY.read(spark, awkward_dir)
    reports = REPORTS.read(spark, awkward_dir)
    daily_history = refresh.DailyHistory(spark, str(tmp_path / "history"))
    daily_history.create(history)
    lag_table = refresh.open_lag_table(spark, str(tmp_path / "lags"))
    lag_table.create(
        add_null_report_columns(lags_by_row(deduplicate_daily_sales(history)))
    )
    is_newer = F.col("reported_at") > timestamp_at_hour(815)
    for batch in (
        reports.filter(is_newer),
        reports.filter(~is_newer),
        reports.filter(~is_newer),
    ):
        daily_history.merge(batch)
        changed_lags = refresh.refresh_lags(lag_table, batch)

    assert changed_lags.isEmpty()
    daily_sales = daily_history.days.read()
    expected = run_duckdb_query(replay_sql.STREAM_HISTORY_UPSERT, awkward_dir)
    assert_same_rows(daily_sales.select(*DAILY_KEYS, "sales", "report_id"), expected)
    assert_same_rows(lag_table.read(), lags_by_row(daily_sales))
    assert_same_rows(
        daily_history.quarantine.read(), reports.subtract(reports.dropna())
    )


def test_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    tables_dir = str(tmp_path)
    assert not refresh.forecast_refresh(spark, awkward_dir, tables_dir).isEmpty()
    assert refresh.forecast_refresh(spark, awkward_dir, tables_dir).isEmpty()
    merged = refresh.history_upsert(spark, awkward_dir, tables_dir)
    assert_same_rows(merged, run_duckdb_query(refresh_sql.HISTORY_UPSERT, awkward_dir))
    assert_same_rows(
        refresh.open_forecast_table(spark, f"{tables_dir}/request_forecasts").read(),
        refresh.forecast_from_daily_sales(REQUESTS.read(spark, awkward_dir), merged),
    )


def test_files_are_ingested_exactly_once_after_crash(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    # The second data row is intentionally malformed.
    csv_text = "date,store,item,sales\n2024-01-01,1,1,3\n2024-01-01,1\n"
    write_upload(input_dir, 1, csv_text)
    job = ingest_sales_files(spark, str(input_dir), job_dir)
    crash_before_checkpoint_commit(job)
    write_upload(input_dir, 2, csv_text)
    job.catch_up()
    assert to_sorted_tuples(job.table.read(), "upload_id", "n_accepted", "n_shape") == [
        (1, 1, 1),
        (2, 1, 1),
    ]
    for table_name, line_no in (("accepted", 2), ("quarantine", 3)):
        df = open_intake_table(spark, job_dir, table_name).read()
        assert to_sorted_tuples(df, "upload_id", "line_no") == [
            (1, line_no),
            (2, line_no),
        ]


def test_empty_file_is_recorded_in_ledger(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    with setting(spark, "spark.sql.streaming.fileSource.log.compactInterval", "2"):
        job = ingest_sales_files(spark, str(tmp_path / "inbox"), str(tmp_path / "job"))
        for upload_id in (1, 2):
            write_upload(tmp_path / "inbox", upload_id, "")
            job.catch_up()
    assert to_sorted_tuples(job.table.read(), "upload_id", "n_accepted") == [
        (1, 0),
        (2, 0),
    ]
