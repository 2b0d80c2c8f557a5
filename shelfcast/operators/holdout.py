"""Positional and time-based train/validation splits."""

from __future__ import annotations

import datetime
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import LAGS, SALES_PANEL
from shelfcast.operators.features import (
    add_calendar_features,
    drop_incomplete_lags,
    build_examples,
    is_invalid_example,
)
from shelfcast.operators.ordering import number_range_partitions
from shelfcast.operators.series import compute_series_lags
from shelfcast.settings import DEFAULTS, HORIZON_DAYS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PositionalSplit:
    """History rows with complete lags, numbered by store, item and date and split at `n_train`."""

    lagged: DataFrame
    n_train: int
    n_validation: int
    n_set_aside: int

    @property
    def train(self) -> DataFrame:
        return self.lagged.filter(F.col("row_pos") < self.n_train)

    @property
    def validation(self) -> DataFrame:
        return self.lagged.filter(F.col("row_pos") >= self.n_train)

    @property
    def set_aside(self) -> DataFrame:
        """Rows excluded from both sets because date or sales is null."""
        return self.lagged.filter(F.col("row_pos").isNull()).drop("row_pos")

    @property
    def labelled(self) -> DataFrame:
        """Training and validation rows, with a `split` column identifying the set."""
        split_label = F.when(F.col("row_pos") < self.n_train, "train").otherwise(
            "validation"
        )
        return self.lagged.filter(F.col("row_pos").isNotNull()).withColumn(
            "split", split_label
        )


def compute_training_size(n_examples: int, train_fraction: float) -> int:
    """Return the training row count, rounded down, treating the fraction as an exact decimal."""
    return int(n_examples * Fraction(str(train_fraction)))


def positional_split(
    history: DataFrame,
    train_fraction: float = DEFAULTS.train_fraction,
    lags: Sequence[int] = LAGS,
) -> PositionalSplit:
    """Build the examples and hold out the last ones in store, item and date order.

    The split is by key, not by time: the series with the highest keys are held out entirely, and
    at most one series appears in both sets. Lags and row positions share one shuffle.
    """
    lagged_df = compute_series_lags(history, lags, in_order=True).drop("series_row")
    numbered_df, n_examples, n_excluded = number_range_partitions(
        drop_incomplete_lags(lagged_df, lags),
        SALES_PANEL.full_order,
        skip=is_invalid_example(),
    )
    n_train = compute_training_size(n_examples, train_fraction)
    split = PositionalSplit(
        add_calendar_features(numbered_df), n_train, n_examples - n_train, n_excluded
    )
    log.info(
        "%d rows to train on, %d held out, %d set aside for want of a date or sales",
        split.n_train,
        split.n_validation,
        split.n_set_aside,
    )
    return split


def get_latest_date(history: DataFrame) -> datetime.date | None:
    """Return the maximum date in the history, or None if it has no dates."""
    return history.agg(F.max("date")).first()[0]


def history_end(history: DataFrame) -> Column:
    """Return the result of `get_latest_date` as a date literal."""
    return F.lit(get_latest_date(history)).cast("date")


def time_split(
    history: DataFrame, holdout_days: int = HORIZON_DAYS, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Build the examples and flag those in the history's last `holdout_days` days as `held_out`."""
    is_holdout = F.col("date") > F.date_sub(history_end(history), holdout_days)
    return build_examples(history, lags).withColumn("held_out", is_holdout)
