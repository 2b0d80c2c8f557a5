"""Train, save and load planners, which are fitted once on a history and reused across requests."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import DAILY_KEYS, SERIES_KEYS, feature_names
from shelfcast.errors import ModelError, TrainingError
from shelfcast.forest.growth import SINGLE_RUN_BUDGET, ResourceBudget
from shelfcast.forest.model import Forest, fit_extra_trees, load_forest
from shelfcast.forest.scoring import ForestScorer
from shelfcast.functions.accuracy import lag_mean
from shelfcast.operators.accuracy import ERROR_METRICS, series_error_stats
from shelfcast.operators.baseline import summarise_series
from shelfcast.operators.features import (
    add_calendar_features,
    select_features,
    locality_sort_key,
    compute_series_tails,
)
from shelfcast.operators.holdout import PositionalSplit, positional_split, time_split
from shelfcast.operators.inventory import add_stock_and_costs, with_policy
from shelfcast.operators.outlook import (
    ForecastInputs,
    build_baseline_inputs,
    build_forecast_inputs,
)
from shelfcast.session import run_concurrently
from shelfcast.settings import DEFAULTS, RunSettings, StockPolicy
from shelfcast.sources import folders
from shelfcast.sources.scratch import materialize

log = logging.getLogger(__name__)

_EDITION, _SUMMARY = "planner", "planner.json"


@dataclass(frozen=True)
class Planner:
    """Forecasts sales and plans inventory using a forest, or the lag mean if `scorer` is None."""

    outlook: ForecastInputs
    policy: StockPolicy = DEFAULTS.policy
    scorer: ForestScorer | None = None

    def forecast(self, requests: DataFrame) -> DataFrame:
        """Add `predicted_sales` and its expected error. The lag mean does not require a date."""
        enriched_requests = self.outlook.describe(requests)
        if self.scorer is None:
            return enriched_requests.withColumn(
                "predicted_sales", lag_mean(self.outlook.lags)
            )
        has_forecast = F.col("predicted_sales").isNotNull()
        error_cols = {name: F.when(has_forecast, F.col(name)) for name in ERROR_METRICS}
        return forecast_sales(self.scorer, enriched_requests).withColumns(error_cols)

    def plan(self, requests: DataFrame) -> DataFrame:
        """Add the forecast, the stock policy, and the resulting stock levels and costs."""
        return add_stock_and_costs(with_policy(self.forecast(requests), self.policy))


class TrainingResult(NamedTuple):
    """A trained forest planner, its train/validation split and its per-series validation errors."""

    planner: Planner
    split: PositionalSplit
    stats: DataFrame


def score_validation(scorer: ForestScorer, examples: DataFrame) -> DataFrame:
    """Add actual sales as `y_true` and the forest's prediction from actual lags as `y_pred`."""
    labelled = examples.withColumn("y_true", F.col("sales"))
    return scorer.predict(
        labelled, "y_pred", likeness=locality_sort_key(labelled, scorer.features)
    )


def forecast_sales(
    scorer: ForestScorer, requests: DataFrame, spread_col: str | None = None
) -> DataFrame:
    """Add unrounded, unclipped `predicted_sales` to requests that already have lag features."""
    features = add_calendar_features(requests)
    return scorer.predict(
        features,
        "predicted_sales",
        spread_col,
        locality_sort_key(features, scorer.features),
    )


def compute_baseline_stats(
    history: DataFrame, settings: RunSettings = DEFAULTS
) -> DataFrame:
    """Compute the lag-mean baseline's error metrics for each series in the positional holdout."""
    summary = summarise_series(history, settings.train_fraction, settings.lags)
    n_rows = F.col("n_errors")
    return summary.filter(n_rows > 0).select(
        *SERIES_KEYS, n_rows.alias("n_rows"), *ERROR_METRICS
    )


def build_baseline_planner(
    history: DataFrame, settings: RunSettings = DEFAULTS
) -> Planner:
    """Build a lag-mean planner, which requires no training."""
    forecast_inputs = build_baseline_inputs(
        history, settings.train_fraction, settings.lags
    )
    return Planner(forecast_inputs, settings.policy)


def fit_forest(
    examples: DataFrame,
    settings: RunSettings = DEFAULTS,
    model_dir: str | None = None,
    resumable: bool = True,
) -> Forest:
    """Fit a forest on the examples' features, with sales as the target.

    With `resumable` and a `model_dir`, trees are saved in smaller batches, which is slower.
    """
    training_data = select_features(examples, settings.lags)
    budget = ResourceBudget() if model_dir and resumable else SINGLE_RUN_BUDGET
    return fit_extra_trees(training_data, settings.forest, model_dir, budget=budget)


def train_scorer(
    history: DataFrame,
    settings: RunSettings = DEFAULTS,
    model_dir: str | None = None,
    resumable: bool = True,
) -> tuple[ForestScorer, PositionalSplit]:
    """Split the history by row position and fit a forest on the training set."""
    split = positional_split(history, settings.train_fraction, settings.lags)
    return ForestScorer(fit_forest(split.train, settings, model_dir, resumable)), split


def train_planner(
    history: DataFrame,
    settings: RunSettings = DEFAULTS,
    model_dir: str | None = None,
    resumable: bool = True,
) -> TrainingResult:
    """Fit a forest on the positional training split and evaluate on the holdout, with no refit."""
    (scorer, split), series_tails = run_concurrently(
        history.sparkSession,
        lambda: train_scorer(history, settings, model_dir, resumable),
        lambda: compute_series_tails(history, settings.lags),
    )
    stats = materialize(series_error_stats(score_validation(scorer, split.validation)))
    return TrainingResult(
        Planner(build_forecast_inputs(series_tails, stats), settings.policy, scorer),
        split,
        stats,
    )


def refit_planner(
    history: DataFrame, settings: RunSettings = DEFAULTS
) -> tuple[Planner, DataFrame]:
    """Evaluate a forest on a time-based holdout and fit the final forest on all examples.

    This gives every active series its own error estimate. Also returns the scored holdout rows.
    """
    examples = materialize(time_split(history, lags=settings.lags))
    train = examples.filter(~F.col("held_out"))
    holdout = examples.filter("held_out")
    for stage, subset in {"train": train, "validate": holdout}.items():
        if subset.isEmpty():
            raise TrainingError(f"the split by time leaves nothing to {stage} on")

    def fit_and_score_holdout() -> DataFrame:
        scored = score_validation(ForestScorer(fit_forest(train, settings)), holdout)
        return materialize(scored.select("row_seq", *DAILY_KEYS, "y_true", "y_pred"))

    scored, final_scorer, series_tails = run_concurrently(
        history.sparkSession,
        fit_and_score_holdout,
        lambda: ForestScorer(fit_forest(examples, settings)),
        lambda: compute_series_tails(history, settings.lags),
    )
    return (
        Planner(
            build_forecast_inputs(series_tails, series_error_stats(scored)),
            settings.policy,
            final_scorer,
        ),
        scored,
    )


def train_and_save_planner(
    history: DataFrame, base_dir: str, settings: RunSettings = DEFAULTS
) -> None:
    """Train a planner and save its forest, lags and error metrics for `load_planner`.

    Each call writes a new version, which supersedes the previous one only once fully written.
    """
    spark = history.sparkSession
    version_dir = folders.next_numbered_path(spark, base_dir, _EDITION)
    result = train_planner(
        history, settings, folders.join(version_dir, "forest"), resumable=False
    )
    forecast_inputs = result.planner.outlook
    forecast_inputs.series.write.parquet(folders.join(version_dir, "series"))
    metadata = {
        "median_sales": forecast_inputs.median_sales,
        "fallback": dict(forecast_inputs.fallback),
        "lags": list(forecast_inputs.lags),
        "policy": asdict(settings.policy),
    }
    folders.write_text(
        spark, folders.join(version_dir, _SUMMARY), json.dumps(metadata, indent=2)
    )
    log.info("stored a planner in %s", version_dir)


def load_planner(spark: SparkSession, base_dir: str) -> Planner:
    """Load the latest complete planner saved under `base_dir` by `train_and_save_planner`."""
    for version_dir, metadata in folders.iter_subfolder_metadata(
        spark, base_dir, _EDITION, _SUMMARY
    ):
        lags = tuple(metadata["lags"])
        series = spark.read.parquet(folders.join(version_dir, "series"))
        forest = load_forest(
            spark, folders.join(version_dir, "forest"), feature_names(lags)
        )
        forecast_inputs = ForecastInputs(
            series, metadata["median_sales"], metadata["fallback"], lags
        )
        return Planner(
            forecast_inputs, StockPolicy(**metadata["policy"]), ForestScorer(forest)
        )
    raise ModelError(f"{base_dir} holds no complete planner")
