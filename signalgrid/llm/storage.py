"""Tables that a job writes under the shared work folder and reads back, to cut its lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from signalgrid.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the folder all executors share, and read again."""
    path = work_dir(df.sparkSession, f"llm-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
