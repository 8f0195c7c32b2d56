"""The operators applied to whole tables, with the parameters used in production.

Each function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupaudit.llm import byte_bpe, exact_dedup, license_scan, packing, quality, sharding, simhash, token_store, url_filter, vector_search, warc
from groupaudit.sources.tables import table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the copy that stays of all documents with the same words and marks."""
    return exact_dedup.exact_duplicates(documents(spark, tables_dir))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, its fingerprint and the group of documents with nearly the same fingerprint."""
    return simhash.near_duplicates(documents(spark, tables_dir), words=3, radius=2)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, its size, symbols, repeated lines and passages, and whether it is good enough to train on."""
    return quality.quality_report(documents(spark, tables_dir))


def training_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training windows of 1,024 tokens."""
    return packing.pack(documents(spark, tables_dir), capacity=1024, end_id=0)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of byte-level tokens, with checksums of its ids and of what they decode to."""
    return byte_bpe.encode_documents(documents(spark, tables_dir))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' tokens to packed files in the order of ids and tell, from the files, where each document lies."""
    rows = documents(spark, tables_dir)
    return token_store.read_tokens(token_store.write_tokens(rows, end_id=2), rows.schema["doc_id"].dataType)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible shuffle of all documents into 40 shards whose row counts differ by one at most."""
    found = sharding.assign_shards(documents(spark, tables_dir), shards=40)
    return found.select("doc_id", (F.col("n_bytes") + 16).alias("size"), "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, equal payloads once, and tell from the archives what was stored for each page."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    found = warc.captures(warc.archive_records(warc.write_archives(pages), with_payload=False))
    kind = pages.schema["page_id"].dataType
    return found.select(
        F.col("metadata.fields")["page-id"].cast(kind).alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.col("metadata.fields")["refers-to-page"].cast(kind).alias("refers_to"),
    )


#: Hosts and sections to take or leave whatever their pages look like.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to take each page by its URL: the longest rule that fits, else how many poor pages the template of its path holds."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return url_filter.judge_urls(pages.withColumn("poor", url_filter.poor_content("html")), URL_RULES, blocked_column="poor")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices that each document holds, and where."""
    return license_scan.scan_licenses(documents(spark, tables_dir))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors, by inner product, of every fiftieth vector."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return vector_search.nearest(vectors, queries=F.col("vec_id") % 50 == 0, k=5, scale=256)
