"""Queries that run each operator with production settings on a full table in a table directory."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from notegauge.llm import (
    bpe,
    mixing,
    quality,
    secret_scan,
    sharding,
    simhash,
    substring_dedup,
    token_counts,
    top_k,
    url_filter,
)
from notegauge.llm.columns import text_or_empty
from notegauge.llm.pretokens import tokenizer_path
from notegauge.llm.starter_findings import generate_synthetic_findings
from notegauge.sources.filesystem import escape_glob
from notegauge.sources.scratch import materialize

SHARDS = 8
QUERY_EVERY = 50
NEIGHBOURS = 5
TOKEN_LIMIT = 1024
COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"

# Crawl policy rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the ``tables`` directory."""
    return spark.read.parquet(escape_glob(f"{tables}/{name}.parquet"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document a slot in one of eight byte-balanced shards, and checksum its text."""
    doc_metadata = read_table(spark, tables, "documents").select(
        "doc_id",
        *sharding.DIMENSIONS,
        sharding.stored_size().alias("size"),
        crc32(text_or_empty("text").cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(doc_metadata, shards=SHARDS, size=col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_token_counts(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, flagging those too long for one training sequence."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return token_counts.count_tokens(
        docs, tokenizer_path(COUNTING_TOKENIZER, tokenizers)
    ).select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def deduplicated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Remove duplicate paragraphs and passages from each document and report what was removed."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs).select(
        "doc_id",
        (col("removed_words") > 0).alias("has_repeats"),
        "removed_words",
        "removed_spans",
        "text",
    )


def token_digests(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Compute checksums of each document's token IDs and of the text they decode to."""
    tokenizer_file = tokenizer_path(ENCODING_TOKENIZER, tokenizers)
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, tokenizer_file).select(
        "doc_id",
        bpe.packed_count("token_ids").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's candidate count, detected secrets, and text with secrets masked."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "source")
    return secret_scan.scan_secrets(
        docs, secret_scan.train(generate_synthetic_findings(spark))
    ).select(
        "doc_id",
        "n_candidates",
        size("secrets").alias("n_secrets"),
        "secrets",
        "masked_text",
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the crawl policy's allow or block verdict for each page, with the matching rule."""
    policy = pa.table(
        [list(column) for column in zip(*URL_RULES)], ["host", "path", "verdict"]
    )
    rules = url_filter.UrlRules.build(spark.createDataFrame(policy))
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(pages, rules).drop("url")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality metrics, whether it passes, and the rules it violates."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    base_rules = lit(["too_short", "repeated_passages"])
    return quality.judge_quality(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Find the top five neighbors by inner product of every 50th embedding, excluding itself."""
    vectors = read_table(spark, tables, "embeddings").select(
        "vec_id", top_k.quantize("embedding").alias("vector")
    )
    query_vectors = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return top_k.top_k(
        query_vectors.withColumnRenamed("vec_id", "query_id"), vectors, NEIGHBOURS
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, tables, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's sampling probability and selection flag, weighting sources equally."""
    docs = read_table(spark, tables, "documents").select(
        "doc_id", "text", "source", "lang"
    )
    return mixing.calibrate(
        materialize(mixing.with_tokens_and_topic(docs).drop("text"))
    )
