"""End-to-end tests for the corpus pipeline."""

from __future__ import annotations

import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from notegauge.llm.pretokens import tokenizer_path
from notegauge.llm.queries import ENCODING_TOKENIZER
from notegauge.llm.secret_scan import MASK
from tests.llm.corpus import collect_by_doc_id, create_document_table, prose


def test_filters_deduplicates_masks_secrets_and_balances_sources(spark, tmp_path):
    # The password is made up for this test.
    password = "0badc0de7e57f00d42"
    valid_rows = [
        (k, f"{prose(k, 100)} password={password}", "en", "ab"[k % 3 > 0])
        for k in range(600)
    ]
    duplicate_rows = [
        (1000 + k, text.title().replace(" ", "  "), "en", "a")
        for k, text, _, _ in valid_rows[:100]
    ]
    low_quality_rows = [
        (2000 + k, prose(k, 100).replace(" ", "### ")) for k in range(600, 700)
    ]
    pq.write_table(
        create_document_table(valid_rows + duplicate_rows + low_quality_rows),
        tmp_path / "documents.parquet",
    )

    actual = collect_by_doc_id(
        corpus_pipeline.run(spark, str(tmp_path)), "source", "n_chars", "token_ids"
    )

    assert actual.keys() <= set(range(600))
    sources = [source for source, _, _ in actual.values()]
    assert 160 < sources.count("a") < 200 and 150 < sources.count("b") < 210
    tokenizer = Tokenizer.from_file(tokenizer_path(ENCODING_TOKENIZER))
    for doc_id, (_, n_chars, token_ids) in actual.items():
        masked = valid_rows[doc_id][1].replace(password, MASK)
        assert (n_chars, token_ids) == (
            len(masked),
            tokenizer.encode(masked, add_special_tokens=False).ids,
        )


def test_empty_table_passes_through_all_stages(spark, tmp_path):
    pq.write_table(create_document_table([]), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
