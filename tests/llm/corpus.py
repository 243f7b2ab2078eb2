"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Deliberate edge cases: unusual whitespace, casing and accents, special tokens, very long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "it's IT'S we'll  \n\n  x\u00a0y\u2003z\x1c\x85 end ",
    "ΟΔΟΣ Σ İstanbul ǅ ẞ e\u0301 é \u212b \u1100\u1161 a\u0323\u0307\u0323",
    "日本語のテキスト 🧑‍🚀 \U0001fae9 \U000323b0x \U00011935\U00011930 \ua7cb 12345 ½²",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "nul\x00byte \ufeff\ufffd word</w>",
    "a" * 5001 + " " + "ab" * 700 + " " + "!" * 333 + " " * 41,
]


def words_in(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int) -> str:
    """Generate a line that passes the quality rules and shares no passage with other seeds."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        if position % 4 == 1:
            return rng.choice(["the", "of", "and", "to", "with"])
        return "".join(rng.choice("bdgklmnrst") + rng.choice("aeiou") for _ in range(3))

    return " ".join(map(generate_word, range(n_words)))


def create_document_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text[, lang[, source]])`` rows."""
    rows_with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    records = [
        (*row, None if row[1] is None else len(row[1])) for row in rows_with_defaults
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in records], DOCUMENT_SCHEMA
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Return the output of ``create_document_table`` as a multi-partition DataFrame."""
    return spark.createDataFrame(create_document_table(rows)).repartition(3)


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect a dict mapping ``doc_id`` to a column value, or a tuple for multiple columns."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
