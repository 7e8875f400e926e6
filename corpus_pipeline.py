"""Cleans and mixes a document corpus for training, stage by stage.

Each stage takes (spark, docs, data folder) and returns what it keeps; ``run`` writes it to the
shared work folder and reads it back as the next stage's documents. All stages but the last
return the columns of ``documents``; the last adds how many words to use of each text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalgrid.llm.decontamination import drop_contaminated
from signalgrid.llm.exact_dedup import drop_exact_copies
from signalgrid.llm.ngram_join import drop_near_copies
from signalgrid.llm.source_mix import mixed_documents
from signalgrid.llm.storage import stored
from signalgrid.llm.toxicity import drop_toxic
from signalgrid.session import limit_batches
from signalgrid.sources.tables import read_table


def harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from ``labels``, grades as harmless."""
    limit_batches(spark)
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    limit_batches(spark)
    return drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of ``benchmark``."""
    limit_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents the mix uses, with the words to take of each."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", harmless),
    ("exact dedup", distinct_texts),
    ("near-duplicate join", distinct_content),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
