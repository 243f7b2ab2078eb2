"""Test corpus queries on the sample tables against reference SQL or an independent computation."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from notegauge.llm import queries, queries_sql
from notegauge.llm.pretokens import tokenizer_path
from tests.comparing import assert_rows_equal, rows_of
from tests.llm.corpus import collect_by_doc_id, words_in
from tests.llm.test_simhash import cluster_brute_force, plain_fingerprint


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist())))


@pytest.mark.parametrize(
    "name", ["url_verdicts", "quality_verdicts", "nearest_embeddings"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    result_df = getattr(queries, name)(spark, sample_dir)
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal(result_df, rows_of(expected))


def test_document_shards(spark, sample_dir, texts):
    result_df = queries.document_shards(spark, sample_dir)
    actual = collect_by_doc_id(
        result_df, "size", "text_crc32", "law", "grown_shard", "shard"
    )
    assert {k: row[:4] for k, row in actual.items()} == {
        k: (len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for k, text in texts.items()
    }
    sizes = [row[0] for row in actual.values()]
    shard_sizes = np.bincount([row[4] for row in actual.values()], sizes)
    assert len(shard_sizes) == 8 and np.abs(
        shard_sizes - shard_sizes.mean()
    ).max() <= max(sizes)


def test_document_token_counts(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.COUNTING_TOKENIZER))
    counts = {
        k: len(tokenizer.encode(text, add_special_tokens=False))
        for k, text in texts.items()
    }
    result_df = queries.document_token_counts(spark, sample_dir)
    assert collect_by_doc_id(result_df, "n_bytes", "n_tokens", "over_limit") == {
        k: (len(texts[k].encode()), count, count > 1024) for k, count in counts.items()
    }


def test_token_digests(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.ENCODING_TOKENIZER))

    def compute_digests(text: str) -> tuple:
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(token_ids, "<u4").tobytes(),
            tokenizer.decode(token_ids, skip_special_tokens=False).encode(),
        )
        return len(token_ids), *(sha256(payload).hexdigest() for payload in payloads)

    result_df = queries.token_digests(spark, sample_dir)
    actual = collect_by_doc_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256")
    assert actual == {k: compute_digests(text) for k, text in texts.items()}


def test_near_duplicate_groups(spark, sample_dir, texts):
    fingerprints = {k: plain_fingerprint(text) for k, text in texts.items()}
    component_ids = cluster_brute_force(fingerprints)
    actual = collect_by_doc_id(
        queries.near_duplicate_groups(spark, sample_dir), "fingerprint", "component_id"
    )
    assert actual == {k: (f"{fingerprints[k]:016x}", component_ids[k]) for k in texts}


def test_deduplicated_documents_share_no_long_passage(spark, sample_dir, texts):
    actual = collect_by_doc_id(
        queries.deduplicated_documents(spark, sample_dir), "text", "has_repeats"
    )
    doc_id_by_ngram_hash = {}
    for doc_id, (text, has_repeats) in actual.items():
        assert has_repeats == (text != texts[doc_id])
        words = words_in(text)
        for start in range(len(words) - 49):
            assert (
                doc_id_by_ngram_hash.setdefault(
                    hash(tuple(words[start : start + 50])), doc_id
                )
                == doc_id
            )
    assert actual.keys() == texts.keys()
    assert 0 < sum(has_repeats for _, has_repeats in actual.values()) < len(texts) / 2


def test_secret_findings_counts_keys_and_passwords(spark, sample_dir, texts):
    secret_pattern = re.compile(r'AKIA[A-Z0-9]{16}|(?i:password=|token = ")\w{16}')
    expected = {k: len(secret_pattern.findall(text)) for k, text in texts.items()}
    assert (
        collect_by_doc_id(queries.secret_findings(spark, sample_dir), "n_secrets")
        == expected
    )
    assert sum(expected.values()) > 0


def test_source_mix_balances_expected_tokens_across_sources(spark, sample_dir, texts):
    mix_pdf = queries.source_mix(spark, sample_dir).toPandas()
    expected_tokens = (
        (mix_pdf.n_tokens * mix_pdf.probability).groupby(mix_pdf.source).sum()
    )
    total_words = sum(len(words_in(text)) for text in texts.values())
    assert sorted(mix_pdf.doc_id) == list(texts)
    assert expected_tokens.tolist() == pytest.approx(
        [0.6 * total_words / len(expected_tokens)] * len(expected_tokens), rel=1e-4
    )
