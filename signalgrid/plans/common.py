"""Helpers shared by the jobs: reading a data folder and writing a run's tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from signalgrid.session import use_utc, work_dir
from signalgrid.sources.files import save_stage
from signalgrid.sources.tables import read_table


class Run:
    """One run of a job: its input folder and the output folder it writes its tables to."""

    def __init__(self, spark: SparkSession, data_dir: str, job: str, out_dir: str | None = None):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = out_dir or work_dir(spark, job)

    def table(self, name: str, stored_order: bool = False) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, stored_order)

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        return save_stage(df, self.path(name))


def day_number(text: str) -> int:
    """``yyyy-MM-dd ...`` text to the integer ``yyyyMMdd``."""
    return int(text[:10].replace("-", ""))
