"""Streaming ingestion of sales files from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import run_concurrently, get_parallelism
from shelfcast.sources import folders, uploads
from shelfcast.sources.scratch import materialize
from shelfcast.sources.stored import AppendTable
from shelfcast.streaming.job import StreamJob, batch_files

_LINE_KEY_SCHEMA = "upload_id bigint, line_no bigint"
_SCHEMAS = {
    "accepted": f"{_LINE_KEY_SCHEMA}, date date, store bigint, item bigint, sales double",
    "quarantine": f"{_LINE_KEY_SCHEMA}, problem string, line string",
    "ledger": "upload_id bigint, n_accepted bigint, n_header bigint, n_shape bigint,"
    " n_value bigint, first_date date, last_date date, total_sales double",
}


def open_intake_table(spark: SparkSession, job_dir: str, name: str) -> AppendTable:
    """Open one of the intake tables: 'accepted', 'quarantine' or 'ledger'."""
    return AppendTable(spark, folders.join(job_dir, name), _SCHEMAS[name])


def ingest_sales_files(
    spark: SparkSession, upload_dir: str, job_dir: str, files_per_batch: int = 10_000
) -> StreamJob:
    """Ingest each upload once, quarantine its invalid lines and record its statistics in a ledger.

    Files must be placed in the folder atomically.
    """
    accepted_table, quarantine_table, ledger_table = (
        open_intake_table(spark, job_dir, name) for name in _SCHEMAS
    )

    def apply_batch(batch_df: DataFrame, version: int) -> None:
        validated_df = materialize(
            uploads.parse_with_layout(
                uploads.split_lines(batch_df), uploads.HISTORY_LAYOUT
            )
        )
        files_df = batch_files(spark, job_dir, version).select(
            uploads.upload_id(F.col("path"))
        )
        run_concurrently(
            spark,
            lambda: accepted_table.append(
                uploads.get_accepted_rows(validated_df), version
            ),
            lambda: quarantine_table.append(
                uploads.get_rejected_lines(validated_df), version
            ),
            lambda: ledger_table.append(
                _build_ledger_rows(files_df, validated_df), version
            ),
        )

    reader = _create_bulk_listing_session(spark).readStream.option(
        "maxFilesPerTrigger", files_per_batch
    )
    return StreamJob(
        uploads.read_text(reader, upload_dir), apply_batch, job_dir, ledger_table
    )


def _create_bulk_listing_session(spark: SparkSession) -> SparkSession:
    """Clone the session with capped file listing parallelism, to avoid one task per file."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        get_parallelism(spark),
    )
    return session


def _build_ledger_rows(files_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Return one summary row per file, including files with no data lines."""
    problem_types = ("header", "shape", "value")
    return (
        validated_df.unionByName(files_df, allowMissingColumns=True)
        .groupBy("upload_id")
        .agg(
            F.count_if(F.col("line_no").isNotNull() & uploads.is_accepted()).alias(
                "n_accepted"
            ),
            *[
                F.count_if(F.col("problem") == name).alias(f"n_{name}")
                for name in problem_types
            ],
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("sales").alias("total_sales"),
        )
    )
