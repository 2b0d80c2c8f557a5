"""Jobs that load uploaded CSV files into tables and quarantine lines that fail to parse.

The `*_files` functions accept any upload directory. The jobs first extract the uploads from the
data directory into a temporary one. Each load overwrites its tables, so reruns are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.ordering import number_rows
from shelfcast.session import run_concurrently
from shelfcast.sources import folders, uploads
from shelfcast.sources.scratch import (
    materialize,
    resolve_output_path,
    create_temp_folder,
)
from shelfcast.sources.stored import overwrite_table
from shelfcast.sources.tables import UPLOADS
from shelfcast.sources.uploads import HISTORY_LAYOUT, LINE_KEYS, REQUESTS_LAYOUT


def load_history_files(
    spark: SparkSession, upload_dir: str, table_dir: str
) -> DataFrame:
    """Load sales files and return every data line with its parsed values or rejection reason."""
    parsed_df = materialize(
        uploads.parse_with_layout(_read_upload_lines(spark, upload_dir), HISTORY_LAYOUT)
    )
    _store(parsed_df, table_dir)
    return parsed_df.drop("line")


def load_request_files(
    spark: SparkSession, upload_dir: str, table_dir: str
) -> DataFrame:
    """Load request files. Accepted lines are numbered across all files in `row_pos`."""
    parsed_df = uploads.parse_with_layout(
        _read_upload_lines(spark, upload_dir), REQUESTS_LAYOUT
    )
    numbered_df = number_rows(parsed_df, LINE_KEYS, skip=~uploads.is_accepted()).rows
    _store(numbered_df, table_dir)
    return numbered_df.select(*LINE_KEYS, "row_pos", *REQUESTS_LAYOUT, "problem")


def load_template_files(
    spark: SparkSession, upload_dir: str, table_dir: str
) -> DataFrame:
    """Load templates with arbitrary columns and return the accepted lines as strings."""
    return _store(
        uploads.parse_template(_read_upload_lines(spark, upload_dir)), table_dir
    )


def load_unknown_files(
    spark: SparkSession, upload_dir: str, table_dir: str
) -> DataFrame:
    """Load files of any schema field by field, inferring each column's type and date format."""
    cells_df = uploads.parse_with_inferred_types(_read_upload_lines(spark, upload_dir))
    return overwrite_table(cells_df, folders.join(table_dir, "cells"))


def load_history_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded sales files, matching columns by header name."""
    table_dir = resolve_output_path(spark, output_dir, "uploaded_history")
    return load_history_files(
        spark, _extract_uploads(spark, data_dir, "history"), table_dir
    )


def load_requests_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded request files, preserving line order."""
    table_dir = resolve_output_path(spark, output_dir, "uploaded_requests")
    return load_request_files(
        spark, _extract_uploads(spark, data_dir, "requests"), table_dir
    )


def load_template_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded templates as strings, adding an empty label column if it is missing."""
    table_dir = resolve_output_path(spark, output_dir, "uploaded_templates")
    return load_template_files(
        spark, _extract_uploads(spark, data_dir, "template"), table_dir
    )


def load_csv_guessed_formats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all uploads regardless of their kind, inferring column types from the data."""
    table_dir = resolve_output_path(spark, output_dir, "uploaded_unknown")
    return load_unknown_files(spark, _extract_uploads(spark, data_dir), table_dir)


def _extract_uploads(
    spark: SparkSession, data_dir: str, kind: str | None = None
) -> str:
    uploads_df = UPLOADS.read(spark, data_dir)
    upload_dir = create_temp_folder(spark, "uploads")
    uploads.unpack_uploads(
        uploads_df.filter(F.col("kind") == kind) if kind else uploads_df, upload_dir
    )
    return upload_dir


def _read_upload_lines(spark: SparkSession, upload_dir: str) -> DataFrame:
    return uploads.split_lines(uploads.read_text(spark.read, upload_dir))


def _store(parsed_df: DataFrame, table_dir: str) -> DataFrame:
    accepted_df = uploads.get_accepted_rows(parsed_df)
    rejected_df = uploads.get_rejected_lines(parsed_df)
    stored_df, _ = run_concurrently(
        parsed_df.sparkSession,
        lambda: overwrite_table(accepted_df, folders.join(table_dir, "accepted")),
        lambda: overwrite_table(rejected_df, folders.join(table_dir, "quarantine")),
    )
    return stored_df
