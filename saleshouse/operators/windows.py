"""Running and comparative windows over already aggregated series.

These windows run after the data is reduced to one row per period (and per group), so even the
un-partitioned ones hold only a few rows per period.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from saleshouse.functions.arithmetic import int_div


def running_window(order: list[Column | str], partition: list[Column | str] | None = None):
    w = Window.orderBy(*order) if not partition else Window.partitionBy(*partition).orderBy(*order)
    return w.rangeBetween(Window.unboundedPreceding, Window.currentRow)


def running_sum(value: str, order: list, partition: list | None = None) -> Column:
    return F.sum(F.col(value)).over(running_window(order, partition))


def expanding_int_mean(value: str, order: list, partition: list | None = None) -> Column:
    """Truncated mean of the non-NULL values from the first period up to this one."""
    w = running_window(order, partition)
    return int_div(F.sum(F.col(value)).over(w), F.count(F.col(value)).over(w))


def group_int_mean(value: str, partition: list) -> Column:
    """Truncated mean of the non-NULL values of the whole partition."""
    w = Window.partitionBy(*partition)
    return int_div(F.sum(F.col(value)).over(w), F.count(F.col(value)).over(w))


def previous_value(value: str, order: list, partition: list | None = None) -> Column:
    w = Window.orderBy(*order) if not partition else Window.partitionBy(*partition).orderBy(*order)
    return F.lag(F.col(value)).over(w)
