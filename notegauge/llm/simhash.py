"""Near-duplicate detection with SimHash (Charikar, 2002), bucketed by covering code anchors.

In the anchor-points method (Afrati, Das Sarma, Rajaraman, Rule, Salihoglu and Ullman, 2014) every
bit string has a home anchor within the code's covering radius, and is replicated to all anchors
within that radius plus the threshold. Two close strings then collide at both of their home anchors.

A code over all 64 bits would need thousands of replicas of each fingerprint. But if two
fingerprints differ in d bits, one of their halves differs in at most d // 2, so each half is
covered separately. The anchors are the 2**26 codewords of the perfect Hamming code of length 31 and
radius 1, giving at most 32 replicas for a threshold of 3. No matching pair is missed, and
candidates are verified against the full fingerprints.

Tables with one row per document or fingerprint use sort-merge joins. On disk they look small enough
to broadcast long after their hash tables have stopped fitting in memory.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode_outer,
    lit,
    posexplode,
    shiftleft,
    shiftright,
)
from xxhash import xxh64_intdigest

from notegauge.functions.literals import nested_literal
from notegauge.llm.columns import document_key, text_or_empty, row_as_struct
from notegauge.llm.tiles import slice_buckets, tile_links
from notegauge.llm.workers import map_texts, offsets_from_sizes
from notegauge.operators.graph import component_labels
from notegauge.operators.skew import join_splittable, top_n_per_group
from notegauge.sources.parquet import repartition_small_scan
from notegauge.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SLICE_ROWS = 1024

_SEED = 42
_HALVES = 2
_CHECK_BITS = 5
_CODE_LENGTH = 2**_CHECK_BITS - 1
_COVERING_RADIUS = 1
_LARGEST_DISTANCE = 7


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    # On bytes, lower() and split() handle only ASCII: A-Z and the six whitespace characters.
    words = text.lower().split()
    if not words:
        return np.zeros(1, np.uint64)
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of its shingle hashes."""
    text_hashes = [
        _shingle_hashes(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    hashes = np.concatenate(text_hashes).view(np.int64)
    counts = np.array([len(h) for h in text_hashes])
    starts = offsets_from_sizes(counts)[:-1]
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        votes = np.add.reduceat((hashes >> bit) & 1, starts)
        fingerprints |= (2 * votes > counts).astype(np.int64) << bit
    return pa.array(fingerprints)


def _flips_by_syndrome(radius: int) -> list[list[int]]:
    """For each syndrome, list the XOR masks of up to ``radius`` bits that produce a codeword.

    A word's syndrome is the XOR of the one-based positions of its set bits; it is 0 for codewords.
    """
    flip_masks: list[list[int]] = [[] for _ in range(2**_CHECK_BITS)]
    for num_bits in range(radius + 1):
        for positions in combinations(range(1, _CODE_LENGTH + 1), num_bits):
            flip_masks[reduce(xor, positions, 0)].append(
                sum(1 << (pos - 1) for pos in positions)
            )
    return flip_masks


def _syndrome(word: Column) -> Column:
    syndrome = lit(0)
    for check_bit in range(_CHECK_BITS):
        parity_mask = sum(
            1 << bit for bit in range(_CODE_LENGTH) if (bit + 1) >> check_bit & 1
        )
        syndrome += shiftleft(bit_count(word.bitwiseAND(parity_mask)) % 2, check_bit)
    return syndrome


def replicate_to_anchor_buckets(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Replicate each ``fingerprint`` as a ``node`` to the ``bucket`` of every anchor in range.

    ``probes`` is true for the fingerprint's home anchors and false for the others.
    """
    if not 0 <= max_distance <= _LARGEST_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_LARGEST_DISTANCE}")
    radius = _COVERING_RADIUS + max_distance // _HALVES
    flip_masks = nested_literal(_flips_by_syndrome(radius), "array<array<long>>")
    words = [
        shiftright("fingerprint", 32 * half).bitwiseAND(2**_CODE_LENGTH - 1)
        for half in range(_HALVES)
    ]
    return (
        fingerprints.select(
            "fingerprint", posexplode(array(*words)).alias("half", "word")
        )
        .withColumn("flip", explode_outer(flip_masks[_syndrome(col("word"))]))
        .select(
            (col("word").bitwiseXOR(col("flip")) * _HALVES + col("half")).alias(
                "bucket"
            ),
            col("fingerprint").alias("node"),
            (bit_count("flip") <= _COVERING_RADIUS).alias("probes"),
        )
    )


def label_fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Assign a connected component ``label`` to each distinct ``fingerprint`` with a neighbour."""

    def is_within_distance(left: pa.Array, right: pa.Array) -> np.ndarray:
        differing_bits = left.to_numpy()[:, None] ^ right.to_numpy()
        return np.bitwise_count(differing_bits.view(np.uint64)) <= max_distance

    sliced = slice_buckets(
        replicate_to_anchor_buckets(fingerprints, max_distance), slice_rows
    )
    edges = tile_links(sliced.withColumn("data", col("node")), is_within_distance)
    return component_labels(edges).withColumnRenamed("node", "fingerprint")


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``fingerprint`` of each ``document``, and a table of distinct fingerprints.

    The latter holds each fingerprint's smallest document key (``first``) and component ``label``.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint = map_texts(
        docs.sparkSession,
        lambda texts: compute_fingerprints(texts, shingle_words),
        text_or_empty("text"),
        "long",
    )
    doc_fingerprints = materialize(
        docs.select(document_key().alias("document"), fingerprint.alias("fingerprint"))
    )
    # Map-side aggregation collapses any number of exact duplicates into one fingerprint.
    distinct = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    labels = label_fingerprint_components(
        repartition_small_scan(distinct.select("fingerprint")), max_distance
    )
    labelled = materialize(
        distinct.join(labels.hint("merge"), "fingerprint", "left").withColumn(
            "label", coalesce("label", "fingerprint")
        )
    )
    return doc_fingerprints, labelled


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` per row; other columns are ignored.

    Texts are lowercased (A-Z only) and fingerprinted from the XXH64 hashes of all their shingles,
    including repeats. Fingerprints are connected if their Hamming distance is at most
    ``max_distance``, and ``component_id`` is the smallest id in the connected component. A text
    with fewer than ``shingle_words`` words forms one shingle. A null or blank text has fingerprint
    0, which is matched like any other. Tied bits are set to 0.

    Duplicate rows are preserved. A null id is used as ``component_id`` only if its component has no
    other id. Empty input gives empty output.
    """
    doc_fingerprints, labelled = _group_near_duplicates(
        docs, shingle_words, max_distance
    )
    component_ids = labelled.groupBy("label").agg(
        F.min("first.doc_id").alias("component_id")
    )
    components = join_splittable(
        labelled.select("fingerprint", "label"), component_ids.hint("merge"), ["label"]
    )
    return join_splittable(
        doc_fingerprints, components.hint("merge"), ["fingerprint"]
    ).select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each ``near_duplicates`` component, unchanged.

    If several rows have that id and the same text, an arbitrary one is kept.
    """
    _, labelled = _group_near_duplicates(docs, shingle_words, max_distance)
    canonical_keys = labelled.groupBy("label").agg(F.min("first").alias("document"))
    rows = docs.select(
        row_as_struct(docs).alias("row"), document_key().alias("document")
    )
    deduplicated = top_n_per_group(rows, ["document"], ["document"], 1)
    return deduplicated.join(
        canonical_keys.hint("merge"), "document", "left_semi"
    ).select("row.*")
