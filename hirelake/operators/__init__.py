"""Reusable DataFrame operators that take any column names.

Each one is expressed with Spark's own aggregates, joins and windows, and is
written so that one very hot key never lands whole in a single task.
"""

from hirelake.operators.components import connected_components
from hirelake.operators.keys import latest_per_key, lowest_per_key, repeat_rows, surplus_per_key
from hirelake.operators.months import explode_active_months
from hirelake.operators.numbering import number_rows
from hirelake.operators.running import running_total

__all__ = [
    "connected_components",
    "explode_active_months",
    "latest_per_key",
    "lowest_per_key",
    "number_rows",
    "repeat_rows",
    "running_total",
    "surplus_per_key",
]
