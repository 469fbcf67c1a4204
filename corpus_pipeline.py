"""From raw documents to a shuffled training corpus, in five stages.

Each stage takes (spark, docs, root) and returns the documents it keeps.  ``run``
writes every stage's result below the session's work folder and lets the next
stage read it, so a lost executor never sends the run back to the start.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.decontamination import drop_leaked
from ledgerloom.llm.language_id import held_out
from ledgerloom.llm.mixing import mix_documents
from ledgerloom.llm.near_duplicates import drop_near_duplicates
from ledgerloom.llm.quality import drop_poor, learn_quality
from ledgerloom.llm.sharding import shard_documents
from ledgerloom.session import work_dir
from ledgerloom.sources.tables import read_table


def select_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_poor(docs, learn_quality(docs, read_table(spark, root, "labels").filter(~held_out())))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are linked by a similarity of 0.8 or more."""
    return drop_near_duplicates(docs, percent=80, collections=12)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return drop_leaked(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out documents until the sources have their target weights."""
    return mix_documents(docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Shuffle the documents and add their shard and slot."""
    return shard_documents(docs)


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``root``."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
