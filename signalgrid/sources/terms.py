"""Keyword lists and the keyword taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalgrid.functions.text import category_label, is_blank
from signalgrid.sources.tables import STORED_ORDER


def keyword_list(lines: DataFrame) -> DataFrame:
    """Keywords from a list of ``(line_no, line)``: lower-cased and not trimmed.

    Blank lines go, and so does a line equal to an earlier one after lower-casing.
    ``position`` numbers the kept keywords from 1 in line order. A keyword list is a small
    dimension table; ranking it is one short window.
    """
    kept = (
        lines.filter(~is_blank("line"))
        .groupBy(F.lower("line").alias("keyword"))
        .agg(F.min("line_no").alias("first_line"))
    )
    w = Window.orderBy("first_line")
    return kept.select("keyword", F.row_number().over(w).cast("int").alias("position"), "first_line")


def read_keyword_file(spark, path: str) -> DataFrame:
    """Reads a keyword text file, one term per line, into ``(line_no, line)``.

    The whole file is one value, so line numbers follow the file however it is split.
    """
    whole = spark.read.text(path, wholetext=True)
    return whole.select(F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n")).alias("i", "line")).select(
        (F.col("i") + 1).cast("int").alias("line_no"), F.regexp_replace("line", "\r$", "").alias("line")
    )


def taxonomy(pairs: DataFrame) -> DataFrame:
    """Distinct (category, term) pairs with display label and term order.

    ``pairs`` must carry the stored position. ``position`` ranks a pair's first stored row
    among the pairs of its category.
    """
    first = pairs.groupBy("category", "term").agg(F.min(STORED_ORDER).alias("_first"))
    w = Window.partitionBy("category").orderBy("_first")
    return first.select(
        "category",
        category_label("category").alias("label"),
        "term",
        F.row_number().over(w).cast("int").alias("position"),
    )
