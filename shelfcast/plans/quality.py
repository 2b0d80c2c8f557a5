"""Jobs that run data quality checks on the inputs before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.baseline import summarise_series
from shelfcast.operators.joins import union_with_label
from shelfcast.operators.ordering import add_row_position
from shelfcast.operators.quality import (
    check_history_quality,
    find_misaligned_lines,
    check_request_quality,
    check_template_quality,
)
from shelfcast.session import run_concurrently
from shelfcast.sources.tables import HISTORY, REQUESTS, TEMPLATE


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per input table and check, the rows that would fail a run or silently distort it."""
    history_df = HISTORY.read(spark, data_dir)
    violations_by_table = {
        HISTORY.name: check_history_quality(history_df),
        REQUESTS.name: check_request_quality(
            REQUESTS.read(spark, data_dir), history_df
        ),
        TEMPLATE.name: check_template_quality(TEMPLATE.read(spark, data_dir)),
    }
    return union_with_label(violations_by_table, "table_name")


def template_alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines where filling the template by position gives a forecast the wrong id."""
    requests_df, template_df = run_concurrently(
        spark,
        lambda: add_row_position(
            REQUESTS.read(spark, data_dir).select("row_seq", "id")
        ),
        lambda: add_row_position(
            TEMPLATE.read(spark, data_dir).select("row_seq", "id")
        ),
    )
    return find_misaligned_lines(requests_df, template_df)


def run_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count at each stage of a run, to show how much history reaches the model."""
    input_tables = {"history": HISTORY, "requests": REQUESTS, "template": TEMPLATE}
    n_rows = F.count("*").alias("n_rows")
    input_counts = {
        stage: table.read(spark, data_dir).agg(n_rows)
        for stage, table in input_tables.items()
    }

    n_lagged, n_examples, n_validation = map(
        F.col, ["n_lagged", "n_examples", "n_errors"]
    )
    count_exprs = {
        "lagged": n_lagged,
        "set_aside": n_lagged - n_examples,
        "train": n_examples - n_validation,
        "validation": n_validation,
        "validated_series": (n_validation > 0).cast("int"),
    }
    totals_df = summarise_series(HISTORY.read(spark, data_dir)).agg(
        *[
            F.coalesce(F.sum(count), F.lit(0)).alias(stage)
            for stage, count in count_exprs.items()
        ]
    )
    return union_with_label(input_counts, "stage").union(
        totals_df.unpivot([], list(count_exprs), "stage", "n_rows")
    )
