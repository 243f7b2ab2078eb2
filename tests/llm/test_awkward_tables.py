"""Test every operator and stage on nulls, duplicates, column name collisions and empty input."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import concat, lit, unhex

import corpus_pipeline
from notegauge.llm import bpe, mixing, quality, secret_scan, sharding, simhash
from notegauge.llm.pretokens import tokenizer_path
from notegauge.llm.starter_findings import generate_synthetic_findings
from notegauge.llm.substring_dedup import remove_repeats
from notegauge.llm.token_counts import count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = "row fields id size cell tie document cuts cut label first given fingerprint a.`b".split()
OUTPUT_COLUMN_NAMES = (
    "shard SLOT n_tokens removed_words token_ids secrets kept topic probability".split()
)


def get_default_tokenizer_path() -> str:
    return tokenizer_path("byte_bpe_50k.json")


OPERATORS = {
    "sharding": lambda docs: sharding.assign_shards(docs, shards=2),
    "token_counts": lambda docs: count_tokens(docs, get_default_tokenizer_path()),
    "substring_dedup": remove_repeats,
    "bpe": lambda docs: bpe.decode(
        bpe.encode(docs, get_default_tokenizer_path()), get_default_tokenizer_path()
    ),
    "bpe_round_trip": lambda docs: bpe.round_trip(docs, get_default_tokenizer_path()),
    "secret_scan": lambda docs: secret_scan.scan_secrets(
        docs,
        secret_scan.train(generate_synthetic_findings(docs.sparkSession, per_kind=5)),
    ),
    "quality": quality.judge_quality,
    "mixing": lambda docs: mixing.calibrate(mixing.with_tokens_and_topic(docs)),
}


@pytest.fixture(scope="module")
def awkward(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, prose(1, 70))] * 3,
        *[(None, None, None, None)] * 2,
    ]
    rows += [(None, prose(2, 70), "en", None), (51, prose(3, 20_000), None, "web")]
    colliding_columns = {
        name: lit("mine") for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    }
    # Deliberately corrupted text: a duplicate with invalid UTF-8 bytes appended.
    corrupted_text = concat(lit(prose(1, 70)), unhex(lit("20FFC3")).cast("string"))
    corrupted_df = documents(spark, [(52, "")]).withColumn("text", corrupted_text)
    return documents(spark, rows).union(corrupted_df).withColumns(colliding_columns)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_input_columns(awkward, name):
    result_df = OPERATORS[name](awkward)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    rows = result_df.collect()
    assert sorted(str(row.doc_id) for row in rows) == sorted(
        str(row.doc_id) for row in awkward.collect()
    )
    assert {row[column] for row in rows for column in INTERNAL_COLUMN_NAMES} == {"mine"}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_empty_input(spark, name):
    assert OPERATORS[name](documents(spark, [])).collect() == []


def test_near_duplicates_preserves_row_count(spark, awkward):
    assert simhash.near_duplicates(awkward).count() == awkward.count()
    assert simhash.near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_input_columns(spark, awkward, name, stage):
    result_df = stage(spark, awkward, "unused")
    rows = result_df.collect()
    assert rows and {
        row[column] for row in rows for column in INTERNAL_COLUMN_NAMES
    } == {"mine"}
    assert name == "bpe_encoding" or result_df.dtypes == awkward.dtypes
    assert stage(spark, documents(spark, []), "unused").collect() == []
