"""Exact decimal arithmetic on costs and quantities.

Spark reduces the scale of a result whose precision could exceed 38 digits. These helpers cast
their operands to a lower precision first to preserve all twelve decimal places of a cost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COST_TYPE = "decimal(38,12)"
QUANTITY_TYPE = "decimal(38,6)"


def total_cost(cost: Column | str) -> Column:
    """Sum costs, returning 0 if there are none."""
    return F.coalesce(F.sum(cost), F.lit(0)).cast(COST_TYPE)


def total_quantity(quantity: Column | str) -> Column:
    """Sum quantities, returning 0 if there are none."""
    return F.coalesce(F.sum(quantity), F.lit(0)).cast(QUANTITY_TYPE)


def subtract_cost(cost: str, other_cost: str) -> Column:
    return F.expr(
        f"CAST({cost} AS decimal(37,12)) - CAST({other_cost} AS decimal(37,12))"
    )


def multiply_cost(cost: str, count: str) -> Column:
    return F.expr(f"CAST({cost} AS decimal(27,12)) * CAST({count} AS decimal(10,0))")
