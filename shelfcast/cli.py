"""Forecast demand and plan stock on Spark."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession

from shelfcast import plans
from shelfcast.errors import ShelfcastError
from shelfcast.forest.model import fit_extra_trees
from shelfcast.operators.features import select_features
from shelfcast.operators.holdout import positional_split
from shelfcast.plans.forecasting import score_requests
from shelfcast.plans.run import run
from shelfcast.session import build_session
from shelfcast.settings import DEFAULTS, ForestSettings, RunSettings, StockPolicy
from shelfcast.sources.csv_files import scan_history, scan_history_and_requests
from shelfcast.sources.folders import join
from shelfcast.sources.scratch import scratch_scope
from shelfcast.sources.stored import overwrite_table
from shelfcast.streaming import replay


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is None:
        summaries = {
            name: inspect.getdoc(job).splitlines()[0] for name, job in jobs().items()
        }
        print("\n".join(f"{name:<30}{summary}" for name, summary in summaries.items()))
        return 0
    try:
        settings = _parse_settings(options)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        with scratch_scope():
            options.command(
                build_session(options.master, dict(options.conf)), options, settings
            )
    except ShelfcastError as error:
        print(f"shelfcast: {error}", file=sys.stderr)
        return 1
    return 0


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the public functions whose first parameters are `spark, data_dir`, keyed by name."""
    plan_modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in [
            *(importlib.import_module(info.name) for info in plan_modules),
            replay,
        ]
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _run(
    spark: SparkSession, options: argparse.Namespace, settings: RunSettings
) -> None:
    input_paths = options.history, options.requests, options.template
    read_options = options.date_format, options.multiline_template
    report = run(spark, *input_paths, options.output, settings, *read_options)
    print(json.dumps(asdict(report), indent=2))


def _fit(
    spark: SparkSession, options: argparse.Namespace, settings: RunSettings
) -> None:
    history_df = scan_history(spark, options.history, options.date_format).rows
    split = positional_split(history_df, settings.train_fraction, settings.lags)
    train_df = select_features(split.train, settings.lags)
    fit_extra_trees(train_df, settings.forest, options.model, resume=options.resume)


def _score(
    spark: SparkSession, options: argparse.Namespace, settings: RunSettings
) -> None:
    paths = options.history, options.requests
    history, requests = scan_history_and_requests(spark, *paths, options.date_format)
    forecasts_df = score_requests(
        requests.rows, history.rows, options.model, settings.lags
    )
    overwrite_table(forecasts_df, join(options.output, "forecasts"))


def _job(spark: SparkSession, options: argparse.Namespace, _: RunSettings) -> None:
    job = jobs()[options.name]
    if not options.output:
        job(spark, options.data).show()
        return
    dirs = {"output_dir": options.output, "model_dir": join(options.output, "model")}
    job_kwargs = {
        name: dirs[name] for name in inspect.signature(job).parameters if name in dirs
    }
    # Avoid a path collision: a job that writes its own outputs may name one after itself.
    result_path = join(
        options.output, f"{options.name}_result" if job_kwargs else options.name
    )
    overwrite_table(job(spark, options.data, **job_kwargs), result_path).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if not the one in spark-defaults.conf"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=lambda text: text.partition("=")[::2],
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_csv_command(name: str, handler: Callable, help_text: str, *path_args: str):
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(command=handler)
        for path_arg in path_args:
            subparser.add_argument(f"--{path_arg}", required=True, metavar="PATH")
        subparser.add_argument(
            "--date-format", help="such as dd/MM/yyyy; guessed by default"
        )
        subparser.add_argument(
            "--lags", type=int, nargs="+", help=f"default {DEFAULTS.lags}"
        )
        return subparser

    run_parser = add_csv_command(
        "run",
        _run,
        "train, forecast and plan",
        "history",
        "requests",
        "template",
        "output",
    )
    run_parser.add_argument(
        "--multiline-template",
        action="store_true",
        help="let its quoted fields span lines",
    )
    run_defaults = {
        name: getattr(DEFAULTS, name) for name in ("train_fraction", "submission_rows")
    }
    _add_settings_arguments(
        run_parser, asdict(DEFAULTS.forest) | asdict(DEFAULTS.policy) | run_defaults
    )

    fit_parser = add_csv_command(
        "fit", _fit, "fit a forest and store it", "history", "model"
    )
    _add_settings_arguments(
        fit_parser,
        asdict(DEFAULTS.forest) | {"train_fraction": DEFAULTS.train_fraction},
    )
    fit_parser.add_argument(
        "--resume", action="store_true", help="go on with a fit that was stopped"
    )

    add_csv_command(
        "score",
        _score,
        "forecast from a stored forest",
        "model",
        "history",
        "requests",
        "output",
    )

    job_parser = subparsers.add_parser(
        "job", help="run one job on a folder of Parquet tables"
    )
    job_parser.set_defaults(command=_job)
    job_parser.add_argument("name", choices=jobs(), metavar="NAME")
    job_parser.add_argument("--data", required=True, metavar="PATH")
    job_parser.add_argument(
        "--output", metavar="PATH", help="folder for its files, tables and result"
    )
    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=None)
    return parser


def _add_settings_arguments(
    parser: argparse.ArgumentParser, defaults: dict[str, float]
) -> None:
    for name, value in defaults.items():
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(flag, type=type(value), help=f"default {value}")


def _parse_settings(options: argparse.Namespace) -> RunSettings:
    """Build settings from CLI options, deriving `z` from the service level if only that is set."""

    def get_overrides(settings_cls: type) -> dict:
        values = {
            field.name: getattr(options, field.name, None)
            for field in fields(settings_cls)
        }
        return {name: value for name, value in values.items() if value is not None}

    policy_overrides = get_overrides(StockPolicy)
    policy = StockPolicy(**policy_overrides)
    if "service_level" in policy_overrides and "z" not in policy_overrides:
        policy = policy.at_service_level(policy.service_level)
    run_overrides = get_overrides(RunSettings)
    run_overrides["lags"] = tuple(run_overrides.get("lags", DEFAULTS.lags))
    return RunSettings(
        ForestSettings(**get_overrides(ForestSettings)), policy, **run_overrides
    )
