"""The corpus pipeline: from raw documents to balanced training shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squadflow.llm.stages import (
    keep_known_languages,
    keep_one_of_near_duplicates,
    mix,
    remove_benchmark_passages,
    shard,
)
from squadflow.session import stored
from squadflow.sources.tables import read_table

STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of a folder, each on what the one before it wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
