"""Settings for a planning run, with the retail chain's defaults."""

from __future__ import annotations

from dataclasses import dataclass, replace
from statistics import NormalDist

from shelfcast.columns import LAGS

# Keeps one tree under 2**21 nodes, so that a single tree can always be broadcast.
MAX_TREE_DEPTH = 20


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. The same settings and data always produce the same trees."""

    n_trees: int = 150
    max_depth: int = 15
    min_samples_split: int = 8
    seed: int = 42

    def __post_init__(self) -> None:
        if self.n_trees < 1:
            raise ValueError("n_trees must be at least 1")
        if not 1 <= self.max_depth <= MAX_TREE_DEPTH:
            raise ValueError(f"max_depth must lie between 1 and {MAX_TREE_DEPTH}")
        if self.min_samples_split < 2:
            raise ValueError("min_samples_split must be at least 2")


@dataclass(frozen=True)
class StockPolicy:
    """Inventory policy parameters for deriving stock levels and costs from forecasts.

    `z` is the safety factor used by the plans: the conventional rounded z-score for a 95% service
    level. `service_level` itself constrains only the plans that minimise cost.
    `holding_rate` is the cost per unit per day, and `stockout_rate` the cost per unit short.
    """

    service_level: float = 0.95
    z: float = 1.65
    lead_time_days: int = 7
    holding_rate: float = 0.5
    stockout_rate: float = 2.0

    def __post_init__(self) -> None:
        if not 0 < self.service_level < 1:
            raise ValueError("service_level must lie strictly between 0 and 1")
        if min(self.lead_time_days, self.holding_rate, self.stockout_rate) <= 0:
            raise ValueError("the lead time and both cost rates must be above 0")

    def at_service_level(self, service_level: float) -> StockPolicy:
        """Return a copy of this policy with the given service level and its exact z-score."""
        return replace(
            self, service_level=service_level, z=NormalDist().inv_cdf(service_level)
        )


@dataclass(frozen=True)
class RunSettings:
    """Configuration for an end-to-end run, from sales history to inventory plan.

    `submission_rows` is the maximum number of rows in the stock submission file.
    """

    forest: ForestSettings = ForestSettings()
    policy: StockPolicy = StockPolicy()
    lags: tuple[int, ...] = LAGS
    train_fraction: float = 0.9
    submission_rows: int = 40_000

    def __post_init__(self) -> None:
        if not self.lags or min(self.lags) < 1 or len(set(self.lags)) < len(self.lags):
            raise ValueError("lags must be distinct whole numbers of at least 1")
        if not 0 < self.train_fraction < 1:
            raise ValueError("train_fraction must lie strictly between 0 and 1")


DEFAULTS = RunSettings()

# Planning horizon in days, which is also the length of time-based holdouts and backtests.
HORIZON_DAYS = 90
