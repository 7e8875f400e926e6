"""Table access and stored row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalgrid.session import table_path

# Column holding a row's stored position: (file path, row index within the file).
STORED_ORDER = "_stored"


def read_table(spark: SparkSession, data_dir: str, name: str, stored_order: bool = False) -> DataFrame:
    """Read the Parquet table ``name`` of ``data_dir``.

    With ``stored_order`` the rows carry their stored position, so that "the row stored last
    wins" can be decided by any task after a shuffle, and the same way on a rerun.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if stored_order:
        df = df.select("*", stored_position())
    return df


def stored_position() -> Column:
    """Stored position of a Parquet row; only valid directly on a file scan."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    ).alias(STORED_ORDER)


def keep_last_stored(df: DataFrame, keys: list[str], values: list[str], order: str = STORED_ORDER) -> DataFrame:
    """One row per ``keys``: the values of the row with the greatest ``order``.

    An aggregate, so each task pre-reduces its rows before the shuffle and a hot key costs
    one row per task, not one task holding all of its rows.
    """
    picked = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(order)).alias("_last")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values])
