"""Column names shared across operators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

SERIES_KEYS = ("store", "item")
DAILY_KEYS = ("store", "item", "date")
REQUEST_COLUMNS = ("row_seq", "id", "store", "item", "date")
CALENDAR_COLUMNS = ("year", "month", "day", "weekday")
# Sort order for deduplicating reports for the same day: the highest values take precedence.
REPORT_ORDER_COLUMNS = ("reported_at", "report_id")
PLAN_METRIC_COLUMNS = (
    "predicted_sales",
    "safety_stock",
    "recommended_inventory",
    "expected_holding_cost",
    "expected_stockout_cost",
    "total_expected_cost",
)

# Default offsets for the lag features.
LAGS = (1, 7, 30)


@dataclass(frozen=True)
class PanelSpec:
    """Column layout of a long-format table containing multiple time series.

    Rows with the same `keys` form a series. Each series is ordered by `date` (nulls last) and then
    by `tie_break`, which must be unique and non-null.
    """

    keys: tuple[str, ...] = SERIES_KEYS
    date: str = "date"
    value: str = "sales"
    tie_break: str = "row_seq"

    @property
    def time_order(self) -> tuple[str, ...]:
        """Sort columns within a single series."""
        return (self.date, self.tie_break)

    @property
    def full_order(self) -> tuple[str, ...]:
        """Sort columns for the whole table: series keys, then time order."""
        return (*self.keys, *self.time_order)


SALES_PANEL = PanelSpec()


def lag_name(lag: int) -> str:
    return f"lag_{lag}"


def lag_names(lags: Sequence[int] = LAGS) -> list[str]:
    return [lag_name(lag) for lag in lags]


def feature_names(lags: Sequence[int] = LAGS) -> list[str]:
    """Return the model's feature columns in order. Store and item are treated as numeric."""
    return [*SERIES_KEYS, *CALENDAR_COLUMNS, *lag_names(lags)]
