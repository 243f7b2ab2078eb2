"""Five-stage pipeline that turns raw documents into a tokenised training mix.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage consumes the full output of the previous one, which is materialized as Parquet first, so
losing an executor only recomputes part of one stage. All but the last preserve the input columns.
Every stage handles nulls, empty texts, duplicate rows, extra columns and empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from notegauge.llm import bpe, mixing, quality, secret_scan, simhash
from notegauge.llm.pretokens import tokenizer_path
from notegauge.llm.queries import ENCODING_TOKENIZER, read_table
from notegauge.llm.starter_findings import generate_synthetic_findings
from notegauge.session import build_session
from notegauge.sources.scratch import discard_materialized, materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars``, keeping every row."""
    masked = secret_scan.mask_secrets(
        docs, secret_scan.train(generate_synthetic_findings(spark))
    )
    return masked.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a mix that weights sources equally and upweights rare languages and topics."""
    return mixing.sample_mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; null text yields no tokens."""
    encoded = bpe.encode(docs, tokenizer_path(ENCODING_TOKENIZER))
    return encoded.withColumn("n_tokens", size("token_ids").cast("long")).drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", mask_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        stage_input = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            discard_materialized(stage_input)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Clean, mix and tokenise a corpus.")
    parser.add_argument("tables", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokenised documents")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
