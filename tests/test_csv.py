"""Tests for reading and writing CSV files. All malformed files are synthetic test data."""

import datetime
import json

import pytest

from shelfcast.cli import jobs, main
from shelfcast.forest import model
from shelfcast.plans import loading, loading_sql
from shelfcast.plans.features import sorted_history_export
from shelfcast.sources import folders
from shelfcast.sources.tables import HISTORY
from tests.support import (
    read_csv_lines,
    day,
    get_physical_plan,
    setting,
    run_duckdb_query,
    table,
    to_sorted_tuples,
    write_upload,
)

HISTORY_COLUMNS = ("row_pos", "date", "store", "item", "sales")


def write(path, text):
    path.write_text(text)
    return str(path)


def dated(path, *dates):
    return write(
        path,
        "\n".join(["id,date,store,item,sales", *[f'1,"{d}",1,1,1' for d in dates]]),
    )


def test_sorted_export_preserves_row_order_across_part_files(
    spark, awkward_dir, tmp_path
):
    n_rows = sorted_history_export(spark, awkward_dir, str(tmp_path)).count()
    headers, lines = read_csv_lines(tmp_path / "sorted_history")
    assert headers == {"row_pos,file_pos,row_seq,store,item,date,sales"}
    assert [int(line.split(",")[0]) for line in lines] == list(range(n_rows))


def test_sorted_export_shuffles_history_twice(spark, awkward_dir, written_plans):
    export_df = sorted_history_export(spark, awkward_dir)
    assert (
        "".join([*written_plans, get_physical_plan(export_df)]).count("Exchange") == 2
    )


def test_padded_part_filenames_sort_in_row_order(spark, tmp_path):
    part_ids = [
        (0, 0),
        (0, 999),
        (0, 1000),
        (10_001, 0),
        (99_999, 0),
        (100_000, 0),
        (1_000_000, 0),
    ]
    for index, (task_id, file_id) in enumerate(part_ids):
        write(tmp_path / f"part-{task_id:05d}-0c1-c2-c{file_id:03d}.csv", f"n\n{index}")
    folders.pad_part_numbers(spark, str(tmp_path))
    assert read_csv_lines(tmp_path) == ({"n"}, list("0123456"))


def test_large_upload_preserves_line_numbers_across_partitions(spark, tmp_path):
    lines = ["" if n % 50 == 0 else f"{n},2024-01-01,1,1" for n in range(2, 1000)]
    write_upload(
        tmp_path / "in", 4, "\r\n".join(["sales,date,store,item", *lines, "cut,"])
    )
    for _ in range(2):
        with setting(spark, "spark.sql.files.maxPartitionBytes", "3000"):
            loading.load_history_files(
                spark, str(tmp_path / "in"), str(tmp_path / "out")
            )
    accepted_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / "out" / name))
        for name in ("accepted", "quarantine")
    )
    assert to_sorted_tuples(accepted_df, "line_no", "sales") == [
        (n, n) for n in range(2, 1000) if n % 50
    ]
    assert to_sorted_tuples(quarantine_df) == [(4, 1000, "shape", "cut,")]


def test_types_and_date_formats_are_inferred_per_file(spark, tmp_path):
    file_contents = [
        "on,units,note,open\n01/03/2024,1,a,true\n02/03/2024,2.5,7,FALSE\n03/03/2024,NA,b,\nx\n",
        "on,units,note,open\n03/01/2024,1,,\n03/02/2024,2,,\n03/03/2024,many,,\n",
        "on\n2024-03-01 10:00:00\n2024-03-02 00:00:00\n2024-03-03 23:59:59\n",
        "on,code\n20240301,77770301\n20240302,77770302\n",
        "on\n1-Mar-2024\n",
        "on\n3/1/2024\n3/2/2024\n",
    ]
    for upload_id, text in enumerate(file_contents):
        write_upload(tmp_path / "in", upload_id, text)
    cells_df = loading.load_unknown_files(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    first_rows_df = cells_df.filter("line_no = 2")
    assert to_sorted_tuples(
        first_rows_df, "upload_id", "column_no", "column_type", "date_format"
    ) == [
        (0, 1, "date", "dd/MM/yyyy"),
        (0, 2, "double", None),
        (0, 3, "string", None),
        (0, 4, "boolean", None),
        (1, 1, "date", "MM/dd/yyyy"),
        (1, 2, "bigint", None),
        (1, 3, "string", None),
        (1, 4, "string", None),
        (2, 1, "date", "yyyy-MM-dd HH:mm:ss"),
        (3, 1, "date", "yyyyMMdd"),
        (3, 2, "bigint", None),
        (4, 1, "date", "d-MMM-yyyy"),
        (5, 1, "date", "M/d/yyyy"),
    ]
    parsed_dates = set(
        to_sorted_tuples(cells_df.filter("column_name = 'on'"), "line_no", "date_value")
    )
    assert parsed_dates == {(n + 1, datetime.date(2024, 3, n)) for n in (1, 2, 3)}
    assert to_sorted_tuples(
        cells_df.filter("problem IS NOT NULL"), "text", "problem"
    ) == [
        ("many", "value"),
        ("x", "shape"),
    ]


def test_inferred_schema_values_match_explicit_schema_values(spark, sample_dir):
    cells = loading.load_csv_guessed_formats(spark, sample_dir).collect()
    inferred_cells = {(c.upload_id, c.line_no, c.column_name): c for c in cells}
    expected = run_duckdb_query(loading_sql.LOAD_HISTORY_CSV, sample_dir).drop_columns(
        "problem"
    )
    for row in expected.drop_null().to_pylist():
        for name in ("date", "store", "item", "sales"):
            cell = inferred_cells[row["upload_id"], row["line_no"], name]
            assert cell[f"{cell.column_type}_value"] == row[name]


@pytest.fixture
def inputs(spark, tmp_path):
    """Write CSVs for ten stores with weekly seasonality and a week to forecast; return CLI args."""
    sales = [
        f"{day(n)},{store},1,{20 + 5 * (n % 7)}"
        for store in range(10)
        for n in range(98)
    ]
    csv_lines = {
        "history": ["date,store,item,sales", *sales],
        "requests": [
            "id,date,store,item",
            *[f"{9 - n},{day(98 + n)},3,1" for n in range(7)],
        ],
        "template": ["id,note", *[f"{n},line {n}" for n in range(7)]],
    }
    return {
        name: [f"--{name}", write(tmp_path / f"{name}.csv", "\n".join(lines))]
        for name, lines in csv_lines.items()
    }


def test_run_command_overwrites_partial_output(inputs, tmp_path, capsys):
    output_dir = tmp_path / "out"
    (output_dir / "submission").mkdir(parents=True)
    write(output_dir / "submission" / "part-0.csv", "id,label\n1,")
    path_args = [
        *inputs["history"],
        *inputs["requests"],
        *inputs["template"],
        "--output",
        str(output_dir),
    ]
    assert (
        main(
            [
                "run",
                *path_args,
                "--n-trees",
                "3",
                "--lags",
                "7",
                "--submission-rows",
                "2",
            ]
        )
        == 0
    )

    report = json.loads(capsys.readouterr().out)
    assert (report["n_train"], report["n_validation"], report["rmse"]) == (819, 91, 0)
    assert [report["n_columns"][name] for name in ("history", "template", "train")] == [
        4,
        2,
        8,
    ]
    headers, lines = read_csv_lines(output_dir / "submission")
    assert (headers, len(lines), lines[0]) == ({"id,note,label"}, 7, "0,line 0,20.0")
    assert [
        line[:2] for line in read_csv_lines(output_dir / "submission_optimized")[1]
    ] == ["9,", "8,"]


def test_fit_and_score_run_as_separate_commands(spark, inputs, tmp_path, capsys):
    common_args = [*inputs["history"], "--model", str(tmp_path / "model")]
    score_args = ["score", *common_args, *inputs["requests"], "--output", str(tmp_path)]
    assert main(score_args) == 1
    assert "no model" in capsys.readouterr().err
    assert main(["fit", *common_args, "--n-trees", "2"]) == 0
    assert main(score_args) == 0
    forecasts_df = spark.read.parquet(str(tmp_path / "forecasts"))
    assert to_sorted_tuples(forecasts_df, "row_seq", "predicted_sales")[0] == (0, 20)


def test_default_fit_resumes_after_failure(spark, inputs, tmp_path, monkeypatch):
    def fit(name, *options):
        return main(
            ["fit", *inputs["history"], "--model", str(tmp_path / name), *options]
        )

    def failing_grow_trees(blocks, trees, *args, original=model.grow_trees):
        if 100 in trees:
            raise RuntimeError("power cut")
        return original(blocks, trees, *args)

    with monkeypatch.context() as patcher, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patcher.setattr(model, "grow_trees", failing_grow_trees)
        fit("stopped")
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in (tmp_path / "stopped").rglob("*.parquet")
    }

    assert mtimes and fit("stopped", "--resume") == fit("whole") == 0
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())
    resumed, baseline = (
        model.load_forest(spark, str(tmp_path / n)) for n in ("stopped", "whole")
    )
    assert resumed.settings.n_trees == 150 and to_sorted_tuples(
        resumed.nodes
    ) == to_sorted_tuples(baseline.nodes)


def test_jobs_can_be_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(jobs())
    assert (
        main(
            ["job", "series_profile", "--data", awkward_dir, "--output", str(tmp_path)]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "series_profile")).count() == 11
