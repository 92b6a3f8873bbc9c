"""Pipeline stages: each takes (spark, docs, folder) and returns the documents that go on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadflow.llm.decontamination import decontaminate
from squadflow.llm.jaccard import one_of_each_group
from squadflow.llm.language import UNKNOWN, learn_languages, predict_language
from squadflow.llm.mixing import mix_sources
from squadflow.llm.queries import SHARDS
from squadflow.llm.sharding import shard_documents
from squadflow.sources.tables import read_table


LEAST_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without letters go too.

    So do those whose language is found with a score below ``LEAST_LANGUAGE_SCORE``.
    Without labelled documents no language is known, and all documents with letters stay.
    """
    model = learn_languages(docs)
    if model is None:
        return docs.where(F.rlike("text", F.lit(r"\p{L}")))
    found = docs.withColumn("_found", predict_language(model, F.col("text")))
    known = (F.col("_found.lang") != UNKNOWN) & (F.col("_found.score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    return one_of_each_group(docs).select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    clean = decontaminate(docs, read_table(spark, folder, "benchmark"), remove="documents")
    return clean.select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the source mix takes it."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard and slot."""
    return shard_documents(docs, SHARDS)
