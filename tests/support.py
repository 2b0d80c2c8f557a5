"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import datetime
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources.tables import HISTORY

START_DATE = datetime.date(2024, 1, 1)


def day(offset: int) -> datetime.date:
    """Return the date `offset` days after Monday, 1 January 2024."""
    return START_DATE + datetime.timedelta(offset)


def timestamp_at_hour(hours: float) -> datetime.datetime:
    """Return the UTC timestamp `hours` hours after the start of 2025."""
    return datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        hours=hours
    )


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def series(
    store: int | None, item: int | None, sales: Iterable[float | None]
) -> list[tuple]:
    """Build history rows, without `row_seq`, for consecutive days from `START_DATE`."""
    return [(day(offset), store, item, value) for offset, value in enumerate(sales)]


def add_row_seq(rows: Iterable[Sequence]) -> list[tuple]:
    """Prepend an increasing, non-contiguous `row_seq` to each row."""
    return [(3 * index + 5, *row) for index, row in enumerate(rows)]


def make_history_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, HISTORY.schema, add_row_seq(rows))


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples, nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on `df`, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recording_plans(record: Callable[[str], None]) -> Iterator[None]:
    """Call `record` with the plan of every DataFrame written or checkpointed, in any thread."""
    write = ClassicDataFrame.write.fget
    checkpoint = ClassicDataFrame.checkpoint

    def with_recording(action: Callable) -> Callable:
        return lambda df: record(get_physical_plan(df)) or action(df)

    with pytest.MonkeyPatch.context() as patcher:
        patcher.setattr(ClassicDataFrame, "write", property(with_recording(write)))
        patcher.setattr(ClassicDataFrame, "checkpoint", with_recording(checkpoint))
        yield


def read_csv_lines(directory: Path) -> tuple[set[str], list[str]]:
    """Return the distinct headers and the data lines of a directory's CSVs, in filename order."""
    files = [path.read_text().splitlines() for path in sorted(directory.glob("*.csv"))]
    return {lines[0] for lines in files}, [
        line for lines in files for line in lines[1:]
    ]


def write_upload(directory: Path, upload_id: int, text: str) -> None:
    path = directory / f"upload_id={upload_id}" / "as sent (copy).csv"
    path.parent.mkdir(parents=True)
    path.write_bytes(text.encode())


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
        if previous_value is not None:
            spark.conf.set(name, previous_value)


def run_duckdb_query(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with the Parquet files in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected), (
        actual.schema,
        expected.schema,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _column_types(pa_table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in pa_table.schema]


def _sorted_rows(pa_table: pa.Table) -> list[tuple]:
    scalar_fields = [
        field for field in pa_table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = pa_table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in sorted_table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
