"""Positions of pattern matches in texts, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,text:string>>"


def find_spans(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches as (start, end, text), in code points, end exclusive.

    The matches and the pieces between them are as long as the text together, so their running
    length is the position.
    """
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    both = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("text"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def add(seen: Column, x: Column) -> Column:
        start = seen["at"] + x["gap"]
        end = start + F.coalesce(F.length(x["text"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), x["text"].alias("text"))
        return F.struct(end.alias("at"), F.when(x["text"].isNull(), seen["found"]).otherwise(F.array_append(seen["found"], span)).cast(SPANS).alias("found"))

    return F.when(F.rlike(text, F.lit(pattern)), F.aggregate(both, nothing, add)["found"]).otherwise(F.array().cast(SPANS))


def before(text: Column, start: Column, chars: int) -> Column:
    """Up to ``chars`` characters in front of ``start``."""
    first = F.greatest(start - chars, F.lit(0))
    return F.substring(text, first + 1, start - first)


def after(text: Column, end: Column, chars: int) -> Column:
    """Up to ``chars`` characters from ``end`` on."""
    return F.substring(text, end + 1, F.lit(chars))
