"""Inventory level and cost formulas. Settings may be constants or columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numeric import excess, round_up


def safety_stock(
    rmse: Column, z_score: Column | float, lead_time_days: Column | int
) -> Column:
    """Return the buffer against forecast error, assuming daily errors are independent."""
    return F.lit(z_score) * rmse * F.sqrt(F.lit(lead_time_days))


def recommended_inventory(forecast: Column, safety_stock_qty: Column) -> Column:
    """Return the daily forecast plus safety stock, rounded up to whole units."""
    return round_up(forecast + safety_stock_qty)


def holding_cost(inventory: Column, holding_rate: Column | float) -> Column:
    """Return the cost of holding the entire inventory for one day."""
    return F.lit(holding_rate) * inventory


def stockout_cost(
    demand: Column, inventory: Column, stockout_rate: Column | float
) -> Column:
    """Return the cost of unmet demand."""
    return F.lit(stockout_rate) * excess(demand, inventory)


def total_cost(holding: Column, stockout: Column) -> Column:
    return holding + stockout
