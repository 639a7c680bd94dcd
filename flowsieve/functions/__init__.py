"""Column expressions shared by the operators."""

from flowsieve.functions.cells import (
    binary_label,
    is_missing,
    is_non_finite_type,
    normalized_double,
)
from flowsieve.functions.times import event_time_to_wall, parse_capture_time, wall_to_event_time

__all__ = [
    "binary_label",
    "is_missing",
    "is_non_finite_type",
    "normalized_double",
    "event_time_to_wall",
    "parse_capture_time",
    "wall_to_event_time",
]
