"""Bloom filters of hashed keys as small DataFrames, built and tested with SQL functions only.

A filter is cut into blocks of 32,768 bits, one row each. A key's hash picks its block and two
bits within it, so testing a key is one join with a table of bounded size, which is broadcast.
The number of blocks follows the number of keys up to ``MAX_BLOCKS`` (32 MB in all); with more
keys the filter lets more rows pass, and the jobs that use it still return the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 32_768
BITS_PER_KEY = 16
MAX_BLOCKS = 8_192


def blocks_for(keys: int) -> int:
    """Blocks of a filter for so many keys."""
    return max(1, min(MAX_BLOCKS, -(-keys * BITS_PER_KEY // BLOCK_BITS)))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(key, F.lit(blocks)).cast("int")


def _bits(key: Column) -> list[Column]:
    mixed = F.xxhash64(key)
    return [F.shiftrightunsigned(mixed, shift).bitwiseAND(F.lit(BLOCK_BITS - 1)) for shift in (0, 30)]


def key_filter(keys: DataFrame, key: Column, blocks: int, at_least: int = 1) -> DataFrame:
    """Filter of the keys whose every bit is set by ``at_least`` rows: (block, bits).

    With ``at_least=2`` it passes all keys that repeat, and few others. Rows are counted by
    bit in each task before the shuffle, so a key of many rows costs one row a task.
    """
    cells = keys.select(_block(key, blocks).alias("block"), F.explode(F.array_distinct(F.array(*_bits(key)))).alias("bit"))
    hits = cells.groupBy("block", "bit").agg(F.count("*").alias("hits")).where(F.col("hits") >= at_least)
    return hits.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))


def mark_possible(df: DataFrame, key: Column, filter_: DataFrame, blocks: int, name: str) -> DataFrame:
    """``df`` with the boolean ``name``: false only where the key is surely not in the filter."""
    table = F.broadcast(filter_.select(F.col("block").alias("_bloom_block"), F.col("bits").alias("_bloom_bits")))
    keyed = df.withColumn("_bloom_key", key)
    joined = keyed.join(table, _block(F.col("_bloom_key"), blocks) == F.col("_bloom_block"), "left")

    def is_set(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring("_bloom_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, (bit % 8).cast("int")) == 1

    first, second = _bits(F.col("_bloom_key"))
    found = F.coalesce(is_set(first) & is_set(second), F.lit(False))
    return joined.withColumn(name, found).drop("_bloom_key", "_bloom_block", "_bloom_bits")


def without(df: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose id is not in ``ids`` (one column of that name); only rows that may be are shuffled."""
    blocks = blocks_for(ids.count())
    marked = mark_possible(df, F.xxhash64(id_col), key_filter(ids, F.xxhash64(id_col), blocks), blocks, "_bloom_hit")
    checked = marked.where("_bloom_hit").join(ids, id_col, "left_anti")
    columns = [F.col(f"`{c}`") for c in df.columns]
    return marked.where("not _bloom_hit").select(columns).unionByName(checked.select(columns))
