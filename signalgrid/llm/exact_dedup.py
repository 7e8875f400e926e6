"""Exact de-duplication in two passes with a Bloom filter of the text hashes that may repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalgrid.llm.bloom import blocks_for, key_filter, mark_possible
from signalgrid.llm.storage import stored
from signalgrid.sources.tables import read_table


def _text(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def _marked(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with ``_repeats``: false for rows whose text surely occurs once."""
    blocks = blocks_for(docs.count())
    key = F.xxhash64(_text(text))
    repeated = key_filter(docs, key, blocks, at_least=2)
    return mark_possible(docs, key, repeated, blocks, "_repeats")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    The first pass counts text hashes in a Bloom filter and keeps the bits hit twice. In the
    second pass only the ids and digests of rows that pass this filter are shuffled; all other
    rows are surely unique and go straight to the output.

    - Texts are equal when their bytes are; null counts as empty.
    - The row with the largest id of its group stays; null ids lose to all others.
    - Of rows that repeat both id and text, one is kept.
    - An empty table gives no rows; other columns are ignored.
    """
    digest = F.sha2(_text(text_col), 256).alias("text_sha256")
    marked = _marked(docs.select(F.col(id_col), F.col(text_col)), text_col)
    single = marked.where(~F.col("_repeats")).select(
        id_col, F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), digest
    )
    rows = marked.where("_repeats").select(id_col, digest).groupBy("text_sha256", id_col).agg(F.count("*").alias("_rows"))
    # A stored table on one side of the join lets Spark split a group that holds much of the rows.
    groups = stored(rows.groupBy("text_sha256").agg(F.max(id_col).alias("keep_id"), F.sum("_rows").alias("group_size")), "copy-groups")
    repeated = (
        rows.join(groups, "text_sha256")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_rows"))))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1))
    )
    return single.unionByName(repeated.select(single.columns))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each distinct text: the one with the largest id.

    Rows with a text of their own are not shuffled. Of the others each task first reduces its
    rows to one for each text.
    """
    marked = _marked(docs, text_col)
    columns = docs.columns
    row = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)])
    best = (
        marked.where("_repeats")
        .groupBy(F.sha2(_text(text_col), 256).alias("_digest"))
        .agg(F.max_by(row, F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))).alias("_row"))
        .select(*[F.col(f"_row.c{i}").alias(c) for i, c in enumerate(columns)])
    )
    return marked.where(~F.col("_repeats")).select(*[F.col(f"`{c}`") for c in columns]).unionByName(best)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy group and decision of every row of ``documents``."""
    return exact_groups(read_table(spark, data_dir, "documents"))
