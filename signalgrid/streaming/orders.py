"""Order stream: hourly buy and sell volume kept up to date as order files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from signalgrid.operators.orders import closed_orders, volume_by_side
from signalgrid.streaming.sinks import batch_writer, latest_per_key, read_batches, run_available

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("command", T.StringType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("open_time", T.StringType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("close_time", T.StringType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
        T.StructField("comment", T.StringType()),
    ]
)


def trade_volume(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Processes available order files into hourly volume by side per symbol.

    No watermark: an order opened long ago still lands in its hour. The aggregate runs in
    update mode; each micro-batch writes the hours it changed, and the latest write per hour
    is the current total.
    """
    stream = spark.readStream.schema(ORDER_SCHEMA).parquet(source)
    hourly = volume_by_side(closed_orders(stream))
    query = hourly.writeStream.outputMode("update").foreachBatch(batch_writer(sink))
    run_available(query, checkpoint)


def trade_volume_result(spark: SparkSession, sink: str) -> DataFrame:
    return latest_per_key(read_batches(spark, sink), ["symbol", "hour"])
