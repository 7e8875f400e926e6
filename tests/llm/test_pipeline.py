"""The whole pipeline on the smallest tables and on odd rows."""

from __future__ import annotations

import os

import corpus_pipeline
from signalgrid.llm.storage import stored


def test_every_stage_keeps_the_columns(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    odd = spark.createDataFrame([(10**6, None, None, None, None), (10**6 + 1, "", None, None, 0), (10**6 + 1, "", None, None, 0)], docs.schema)
    columns, rows = docs.columns, docs.unionByName(odd)
    for name, stage in corpus_pipeline.STAGES:
        before, rows = rows.count(), stored(stage(spark, rows, sf_small), "stage-test")
        assert 0 < rows.count() <= before, name
        assert rows.columns[: len(columns)] == columns
    assert rows.columns == [*columns, "taken_words"]
    assert rows.select("text").distinct().count() == rows.count()
