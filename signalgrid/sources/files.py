"""Writers and readers for stage tables, wide hourly CSV files and per-key file exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_stage(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as a Parquet stage table and returns the table read back.

    Reading back cuts the lineage: later stages start from the stored rows, and a lost
    executor costs a re-read of the stage, not a recomputation of everything before it. A path
    that exists already is an error: nothing is replaced.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _csv_field(c: F.Column) -> F.Column:
    """A CSV field: quoted when it holds a comma, quote or line break; inner quotes doubled."""
    text = c.cast("string")
    needs = text.rlike('[",\\r\\n]')
    return F.when(text.isNull(), F.lit("")).when(
        needs, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    ).otherwise(text)


def write_wide_hourly_csv(long: DataFrame, path: str, series: str, value: str, time: str = "hour") -> None:
    """Writes long ``(time, series, value)`` rows as one wide CSV file with a header.

    The first column is ``time``, then one column per series by name, empty where the series
    has no row. Lines are built as text from one array per row, so names that differ only in
    case stay apart and any number of series is one expression. One file with ordered lines is
    what readers of this format expect, so one task writes it.
    """
    names = long.select(series).distinct().agg(F.array_sort(F.collect_list(series)).alias("_names"))
    names = names.select("_names", F.size("_names").alias("_n")).persist()
    place = names.select(F.posexplode("_names").alias("_i", series))
    cell = F.struct("_i", _csv_field(F.col(value)).alias("_v"))
    rows = long.join(place, series).groupBy(time).agg(F.array_sort(F.collect_list(cell)).alias("_c"))
    # Before each cell come as many commas as columns lie between it and the one before.
    commas = lambda j: F.col("_c")[j]["_i"] - F.coalesce(F.get("_c", j - 1)["_i"], F.lit(-1))
    cells = F.array_join(F.transform("_c", lambda x, j: F.concat(F.repeat(F.lit(","), commas(j)), x["_v"])), "")
    tail = F.repeat(F.lit(","), F.lit(names.first()["_n"] - 1) - F.element_at("_c", -1)["_i"])
    line = F.concat(F.date_format(time, "yyyy-MM-dd HH:mm:ss"), cells, tail)
    quoted = F.transform("_names", lambda x: F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"')))
    header = names.select(F.lit(None).cast("timestamp").alias("_t"), F.concat_ws(",", F.lit(f'"{time}"'), quoted).alias("value"))
    lines = header.unionByName(rows.select(F.col(time).alias("_t"), line.alias("value")))
    lines.orderBy(F.col("_t").asc_nulls_first()).coalesce(1).select("value").write.text(path)
    names.unpersist()


def read_wide_hourly_csv(spark: SparkSession, path: str, series: str, value: str, time: str = "hour") -> DataFrame:
    """Reads a wide hourly CSV back into long ``(time, series, value)`` rows with a cell.

    The header's names are matched to the cells by position, so they are kept exactly. Names
    hold no line breaks and cells are numbers; any number of series can be read.
    """
    lines = spark.read.text(path)
    is_header = F.startswith("value", F.lit(f'"{time}"'))
    # A field of the header is in quotes, with inner quotes doubled.
    fields = F.regexp_extract_all("value", F.lit('"((?:[^"]|"")*+)"'), F.lit(1))
    names = lines.where(is_header).select(F.posexplode(fields).alias("_i", "_name"))
    cells = lines.where(~is_header).select(F.split("value", ",").alias("_f")).select(
        F.to_timestamp(F.col("_f")[0]).alias(time), F.posexplode("_f").alias("_i", value)
    )
    found = cells.where((F.col("_i") > 0) & (F.col(value) != "")).join(names, "_i")
    return found.select(time, F.replace("_name", F.lit('""'), F.lit('"')).alias(series), value)


def write_by_key(df: DataFrame, path: str, keys: list[str], fmt: str = "csv") -> None:
    """One folder per key value, each holding one file: per-keyword or per-category exports."""
    writer = df.repartition(*keys).write.partitionBy(*keys)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
