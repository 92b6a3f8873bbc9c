"""The operators applied to the tables of a folder, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadflow.llm.collocations import collocations
from squadflow.llm.decontamination import decontaminate
from squadflow.llm.html_text import extract_text
from squadflow.llm.jaccard import near_duplicates
from squadflow.llm.language import learn_languages, predict_language
from squadflow.llm.line_dedup import deduplicate_lines
from squadflow.llm.mixing import mix_sources
from squadflow.llm.sharding import shard_documents
from squadflow.llm.topk import nearest_vectors
from squadflow.llm.url_filter import judge_urls
from squadflow.llm.vector_dedup import near_vectors
from squadflow.llm.warc import base32, read_archives, write_archives
from squadflow.session import scratch_path, stored
from squadflow.sources.tables import read_table

SHARDS = 24

URL_RULES = """
    SELECT * FROM VALUES
        ('net', '/', 'block'),
        ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
    AS rules(host, path, verdict)
"""


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    mixed = mix_sources(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow and block."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), spark.sql(URL_RULES)).drop("url")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document, with near-equal bytes in every shard."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return shard_documents(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document holds passages of, and how many of its words they make up."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of each document."""
    return near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five closest vectors of every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    pages = read_table(spark, folder, "pages")
    texts = pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return texts.select("*", F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records that the pages become in WARC archives, as read back from them.

    Sizes and digests are those of the payloads that were read; a revisit has those of the response it refers to.
    """
    path = scratch_path(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), path)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    records = stored(read_archives(spark, path, payload=True).select(
        page("record_id").alias("page_id"), "record_type", page("refers_to").alias("refers_to"),
        F.octet_length("payload").cast("long").alias("bytes"), F.sha1("payload").alias("digest"),
    ), "records")
    source = F.coalesce("refers_to", "page_id").alias("source")
    payloads = records.where("record_type = 'response'").dropDuplicates(["page_id"]).select(
        F.col("page_id").alias("source"), F.col("bytes").alias("payload_bytes"), base32(F.col("digest")).alias("payload_digest")
    )
    return records.select("page_id", "record_type", "refers_to", source).join(payloads, "source", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that nearly repeat an earlier one."""
    return deduplicate_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language that stand together most distinctly."""
    return collocations(read_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The near duplicates of each vector, and which vector of each component is kept."""
    return near_vectors(read_table(spark, folder, "embeddings"))
