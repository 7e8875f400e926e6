"""Exactly-once sinks for micro-batches on plain Parquet, and reading their final state.

Each attempt at a micro-batch is written to a folder of its own, and readers take the last
attempt of each micro-batch. A batch replayed after a failure so replaces its earlier partial
output without anything being deleted; the stream's checkpoint decides which are replayed.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"
ATTEMPT = "attempt"


def batch_writer(path: str, partition_by: list[str] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=<id>/attempt=<time>``."""

    def write(df: DataFrame, batch_id: int) -> None:
        target = os.path.join(path, f"{BATCH}={batch_id}", f"{ATTEMPT}={time.time_ns()}")
        df.write.partitionBy(*partition_by or []).parquet(target)

    return write


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the last attempt at each micro-batch, with their ``batch_id``."""
    rows = spark.read.parquet(path)
    last = rows.groupBy(BATCH).agg(F.max(ATTEMPT).alias(ATTEMPT))
    return rows.join(last, [BATCH, ATTEMPT]).drop(ATTEMPT)


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from its latest micro-batch: the state an update-mode stream leaves."""
    values = [c for c in updates.columns if c not in keys and c != BATCH]
    picked = F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
    return updates.groupBy(*keys).agg(picked).select(*keys, "_v.*")


def run_available(query_builder, checkpoint: str):
    """Starts a stream that processes every file available now, then stops; waits for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def late_rows(query) -> int:
    """Rows that a finished run left out because they came after the watermark.

    Spark keeps the progress of the last ``spark.sql.streaming.numRecentProgressUpdates`` micro-batches.
    """
    return sum(state["numRowsDroppedByWatermark"] for progress in query.recentProgress for state in progress["stateOperators"])
