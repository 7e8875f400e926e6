"""Value expressions: interest levels, direction labels and class choice."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Search-interest exports write values below one as this token.
BELOW_ONE = "<1"


def parse_interest(text: Column | str) -> Column:
    """Interest text to an integer: ``<1`` is 0, anything else its integer value."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(F.trim(c) == BELOW_ONE, F.lit(0)).otherwise(F.trim(c).try_cast("int"))


def direction_label(x: Column | str, threshold: float) -> Column:
    """1 above ``threshold``, -1 below its negative, otherwise 0, also for NULL."""
    c = F.col(x) if isinstance(x, str) else x
    t = F.lit(float(threshold))
    return F.when(c > t, F.lit(1)).when(c < -t, F.lit(-1)).otherwise(F.lit(0)).cast("int")


def movement_class(label: Column | str) -> Column:
    """Direction label to class: 0 steady, 1 up, 2 down."""
    c = F.col(label) if isinstance(label, str) else label
    return F.when(c == -1, F.lit(2)).otherwise(c).cast("int")


def event_target(label: Column | str) -> Column:
    """1 for a significant move either way, else 0."""
    c = F.col(label) if isinstance(label, str) else label
    return F.abs(c).cast("int")


def argmax_class(probs: Column | str) -> Column:
    """0-based index of the largest element; the lowest index wins a tie."""
    c = F.col(probs) if isinstance(probs, str) else probs
    return (F.array_position(c, F.array_max(c)) - 1).cast("int")
