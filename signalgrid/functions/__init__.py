"""Column expressions used across the library."""

from signalgrid.functions.text import category_label, fold_case, fold_spaces, is_blank
from signalgrid.functions.time import (
    hour_ending,
    hour_literal,
    hours_between,
    is_open_order,
    offset_to_utc,
    order_timestamp,
    quote_timestamp,
)
from signalgrid.functions.values import (
    argmax_class,
    direction_label,
    event_target,
    movement_class,
    parse_interest,
)

__all__ = [
    "argmax_class",
    "category_label",
    "direction_label",
    "event_target",
    "fold_case",
    "fold_spaces",
    "hour_ending",
    "hour_literal",
    "hours_between",
    "is_blank",
    "is_open_order",
    "movement_class",
    "offset_to_utc",
    "order_timestamp",
    "parse_interest",
    "quote_timestamp",
]
