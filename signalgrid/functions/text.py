"""Text expressions: case folding, white-space folding and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_case(text: Column | str) -> Column:
    """Lower-case text for matching; spaces are kept as they are."""
    c = F.col(text) if isinstance(text, str) else text
    return F.lower(c)


def fold_spaces(text: Column | str) -> Column:
    """Lower-case text with every run of white space turned into one space."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.lower(c), r"\s+", " ")


def category_label(category: Column | str) -> Column:
    """Display label of a taxonomy category: underscores become spaces."""
    c = F.col(category) if isinstance(category, str) else category
    return F.replace(c, F.lit("_"), F.lit(" "))


def is_blank(text: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    c = F.col(text) if isinstance(text, str) else text
    return c.isNull() | (F.trim(F.regexp_replace(c, r"\s", " ")) == "")
