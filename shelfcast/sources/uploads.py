"""Parsing of CSV uploads from stores. Each file has its own header, and any line may be malformed.

An upload is a file named `upload_id=<number>.csv`, or the only file in a subfolder named
`upload_id=<number>`. Files are read as lines of text, so large files are split across tasks and
each line is validated independently.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfcast.functions.calendar import parse_date
from shelfcast.functions.numeric import all_not_null, any_of
from shelfcast.functions.text import csv_fields, parse_id, parse_quantity, value_text
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.ordering import number_rows
from shelfcast.session import get_parallelism
from shelfcast.sources import folders
from shelfcast.sources.csv_files import file_split
from shelfcast.sources.guessing import guess_readings, typed_values
from shelfcast.sources.scratch import materialize

LINE_KEYS = ("upload_id", "line_no")

# Maps each required column to its parser.
Layout = Mapping[str, Callable[[Column], Column]]
HISTORY_LAYOUT = {
    "date": parse_date,
    "store": parse_id,
    "item": parse_id,
    "sales": parse_quantity,
}
REQUESTS_LAYOUT = {
    "id": parse_id,
    "date": parse_date,
    "store": parse_id,
    "item": parse_id,
}


def unpack_uploads(uploads: DataFrame, folder: str) -> None:
    """Write the uploads archived in a table out as files, appending a newline to each.

    On a mounted file system, tasks write directly into the folder. Other storage uses Spark's
    partitioned writer, which needs one subfolder per upload and is slow to commit and to list.
    """
    spark = uploads.sparkSession
    partitioned_df = uploads.select("upload_id", "content").repartition(
        get_parallelism(spark), "upload_id"
    )
    file_system, hadoop_path = folders.resolve_filesystem(spark, folder)
    if file_system.getUri().getScheme() != "file":
        partitioned_df.write.mode("append").partitionBy("upload_id").text(folder)
        return
    folders.ensure_folder(spark, folder)
    local_dir = Path(file_system.makeQualified(hadoop_path).toUri().getPath())
    files_df = partitioned_df.withColumn("content", F.col("content").cast("binary"))
    files_df.sortWithinPartitions("upload_id").foreachPartition(
        partial(_write_files, local_dir)
    )


def _write_files(folder: Path, uploads: Iterable[Row]) -> None:
    """Write each upload atomically via a hidden temp file, so task retries create no duplicates."""
    for file_id, rows in groupby(uploads, itemgetter("upload_id")):
        temp_path = folder / f".{uuid.uuid4().hex}"
        with temp_path.open("xb") as file:
            file.writelines((row.content or b"") + b"\n" for row in rows)
        temp_path.replace(folder / f"upload_id={file_id}.csv")


def upload_id(path: Column) -> Column:
    """Extract the upload ID from a file path. A path without one fails the job."""
    suffix = F.substring_index(path, "/upload_id=", -1)
    parsed_id = F.regexp_extract(suffix, "^(-?[0-9]+)[./]", 1).try_cast("bigint")
    invalid_path_error = F.raise_error(
        F.concat(path, F.lit(" is not named after an upload_id"))
    )
    return F.coalesce(parsed_id, invalid_path_error).alias("upload_id")


def read_text(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read the raw lines of all uploads in a folder, as a batch or a stream, for `split_lines`."""
    raw_df = reader.text(folder, lineSep="\n", recursiveFileLookup=True).withColumns(
        file_split()
    )
    return raw_df.select(upload_id(F.col("_file")), "_offset", "value")


def split_lines(raw_df: DataFrame) -> DataFrame:
    """Return one row per non-empty data line, with its `line_no`, `line`, `fields` and `names`.

    `fields` is null if the line's quoting is malformed; `names` is null if the header is malformed
    or empty. Spark's reader has already stripped any leading byte-order mark.
    """
    raw_line = F.col("value")
    line = F.when(
        raw_line.endswith("\r"), F.left(raw_line, F.length(raw_line) - 1)
    ).otherwise(raw_line)
    row_id = F.monotonically_increasing_id()
    # Without coalescing, every few small files would get their own task and scratch file.
    raw_df = raw_df.coalesce(2 * get_parallelism(raw_df.sparkSession))
    lines_df = materialize(
        raw_df.withColumns({"line": line, "_serial": row_id}).drop("value")
    )

    # A task reads each file split sequentially, so only the splits need to be sorted.
    splits_df = lines_df.groupBy("upload_id", "_offset").agg(
        F.count("*").alias("_n"), F.min(F.struct("_serial", "line")).alias("_top")
    )
    running_window = Window.partitionBy("upload_id").orderBy("_offset")
    first_line_no = F.sum("_n").over(running_window) - F.col("_n") + 1
    splits_df = splits_df.withColumn(
        "_header", F.first("_top.line").over(running_window)
    ).select(
        "upload_id",
        "_offset",
        (first_line_no - F.col("_top._serial")).alias("_shift"),
        csv_fields(F.nullif("_header", F.lit(""))).alias("names"),
    )
    return (
        join_lookup(lines_df, splits_df, ["upload_id", "_offset"])
        .withColumn("line_no", F.col("_serial") + F.col("_shift"))
        .filter((F.col("line_no") > 1) & (F.col("line") != ""))
        .select(*LINE_KEYS, "line", "names", csv_fields(F.col("line")).alias("fields"))
    )


def detect_structure_error() -> Column:
    """Flag `split_lines` rows: 'header' (bad header), 'shape' (bad quoting or field count) or null."""
    field_count_matches = F.array_size("fields").eqNullSafe(F.array_size("names"))
    return F.when(F.col("names").isNull(), "header").when(~field_count_matches, "shape")


def parse_with_layout(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse a layout's columns by header name. Invalid lines get a `problem` and raw text instead."""
    positions = {name: F.array_position("names", name).cast("int") for name in layout}
    raw_values = {
        name: value_text(F.get("fields", position - 1))
        for name, position in positions.items()
    }
    has_missing_column = any_of(position == 0 for position in positions.values())
    parsed_df = lines_df.select(
        *LINE_KEYS,
        "line",
        F.when(has_missing_column, "header")
        .otherwise(detect_structure_error())
        .alias("problem"),
        *[raw_value.alias(f"_{name}") for name, raw_value in raw_values.items()],
    ).withColumns({name: parse(F.col(f"_{name}")) for name, parse in layout.items()})

    has_parse_error = any_of(
        F.col(f"_{name}").isNotNull() & F.col(name).isNull() for name in layout
    )
    validated_df = parsed_df.withColumn(
        "problem", F.coalesce("problem", F.when(has_parse_error, "value"))
    )
    value_columns = [F.when(is_accepted(), F.col(name)).alias(name) for name in layout]
    return validated_df.select(
        *LINE_KEYS, *value_columns, "problem", _rejected_text().alias("line")
    )


def is_accepted() -> Column:
    return F.col("problem").isNull()


def _rejected_text() -> Column:
    """Return the raw text for rejected lines and null otherwise, as only the quarantine needs it."""
    return F.when(~is_accepted(), F.col("line"))


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(is_accepted()).drop("problem", "line")


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(~is_accepted()).select(*LINE_KEYS, "problem", "line")


def parse_template(lines_df: DataFrame) -> DataFrame:
    """Keep all fields as text, add an empty label if there is none, and number each file's rows."""
    validated_df = lines_df.withColumn("problem", detect_structure_error()).withColumn(
        "line", _rejected_text()
    )
    numbered_df = number_rows(validated_df, LINE_KEYS, skip=~is_accepted()).rows
    start_positions_df = numbered_df.groupBy("upload_id").agg(
        F.min("row_pos").alias("_start")
    )
    has_label = F.array_contains("names", "label")
    return join_lookup(numbered_df, start_positions_df, ["upload_id"]).select(
        *LINE_KEYS,
        (F.col("row_pos") - F.col("_start")).alias("row_pos"),
        *[
            F.when(has_label, F.col(name))
            .otherwise(F.array_append(name, default))
            .alias(name)
            for name, default in {"names": "label", "fields": ""}.items()
        ],
        "problem",
        "line",
    )


def parse_with_inferred_types(lines_df: DataFrame) -> DataFrame:
    """Return one row per field of `split_lines`, parsed as its column's inferred type.

    Files have different schemas, so the result is in long format: each value is stored in the
    column for its type, next to its original `text`. A field that fails to parse has the `problem`
    'value'. A line that cannot be split is kept intact as column 0.
    """
    exploded_fields = F.posexplode_outer(
        F.when(is_accepted(), F.col("fields")).otherwise(F.array("line"))
    )
    column_no = F.when(is_accepted(), F.col("pos") + 1).otherwise(0)
    cells_df = materialize(
        lines_df.withColumn("problem", detect_structure_error())
        .select(*LINE_KEYS, "names", "problem", exploded_fields)
        .select(
            *LINE_KEYS,
            column_no.alias("column_no"),
            F.get("names", column_no - 1).alias("column_name"),
            F.col("col").alias("text"),
            F.when(is_accepted(), value_text(F.col("col"))).alias("value"),
            "problem",
        )
    )
    column_keys = ["upload_id", "column_no"]
    typed_columns = typed_values(F.col("value"), F.col("reading"))
    typed_df = join_lookup(
        cells_df, guess_readings(cells_df, column_keys), column_keys
    ).withColumns(typed_columns)
    is_parsed = any_of(F.col(name).isNotNull() for name in typed_columns)
    has_parse_error = all_not_null(["reading", "value"]) & ~is_parsed
    return typed_df.select(
        *LINE_KEYS,
        "column_no",
        "column_name",
        F.coalesce("column_type", F.lit("string")).alias("column_type"),
        "date_format",
        "text",
        *typed_columns,
        F.coalesce("problem", F.when(has_parse_error, "value")).alias("problem"),
    )
