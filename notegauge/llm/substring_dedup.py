"""Remove duplicate paragraphs and passages from documents.

Paragraphs that collide in a MinHash band are verified by exact Jaccard similarity, and only the
first occurrence in each connected component counts as original. Short lines are banded and verified
both individually and together with their neighbours, and duplicate lines are removed when they form
a long enough run. Banding cannot detect a quotation embedded in otherwise dissimilar paragraphs.
Those are found by exact matching on the segments from ``text_units``, which follow the same steps:

1. A single scan hashes every unit. Before any comparison, units without a bucket collision are
   filtered out and identical units are deduplicated.
2. For distinct units that share a bucket, shingles or windows are fetched and compared.
3. The results are joined back to all occurrences, and each document's duplicate ranges are removed.

Every step uses map-side aggregation or a join that Spark can split under skew, so a passage may
occur in any fraction of the documents. Words are compared by one 64-bit hash, whole units and
windows by two.
"""

from __future__ import annotations

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from notegauge.llm.columns import (
    document_key,
    text_or_empty,
    to_valid_utf8,
    row_as_struct,
)
from notegauge.llm.paragraph_links import link_similar_paragraphs
from notegauge.llm.passage_matches import find_matching_spans, position
from notegauge.llm.repeated_windows import repeated_windows
from notegauge.llm.shared_buckets import scan_units, find_shared_buckets, unpack_units
from notegauge.llm.text_units import (
    DedupConfig,
    remove_word_ranges,
    inner_hashes,
    resolve_removal_ranges,
)
from notegauge.llm.workers import map_texts
from notegauge.operators.graph import component_labels
from notegauge.operators.skew import join_splittable, top_n_per_group
from notegauge.sources.scratch import (
    discard_materialized,
    materialize,
    releasing_shuffles,
)
from notegauge.sources.task_sizes import using_settings

_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_CUT_TEXT = pa.struct(
    {"text": pa.string(), "removed_words": pa.int64(), "removed_spans": _SPANS}
)

_PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_HASH_JOIN_SIZE = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"

# Passages overlap, so their shingles can be many times larger than the input batch of texts.
_FETCH_BYTES = 1 << 18

# Sorting on a leading numeric hash is much faster than sorting on the document struct alone.
_BY_DOCUMENT = ["document_hash", "document"]


def _is_whole_line_unit() -> Column:
    return col("is_paragraph") | col("is_passage")


def _document_keys(document: Column) -> list[Column]:
    return [xxhash64(document).alias("document_hash"), document.alias("document")]


def _find_candidate_occurrences(scanned: DataFrame, shared: DataFrame) -> DataFrame:
    """Return ``anchor``, ``digest`` and ``place`` for units that have a copy or share a bucket."""
    return materialize(
        join_splittable(unpack_units(scanned), shared, ["digest"], "left_semi").select(
            "anchor",
            "digest",
            struct("document", "first_word", "end_word").alias("place"),
            "is_paragraph",
            "is_passage",
        )
    )


def _with_hubs(
    members: DataFrame, hub_order: list[Column | str], bucket_filter: Column
) -> DataFrame:
    """Add ``size``, ``hub`` and ``hub_place`` to members of buckets that pass ``bucket_filter``.

    Buckets with identical members are deduplicated.
    """
    buckets = (
        members.groupBy("bucket")
        .agg(
            F.min(struct(*hub_order, "content", "place")).alias("hub"),
            count("*").alias("size"),
            bit_xor(xxhash64("content")).alias("signature"),
            bucket_filter.alias("matters"),
        )
        .filter("matters")
        .groupBy("hub", "size", "signature")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "size", "hub.content", "hub.place")
        .toDF("bucket", "size", "hub", "hub_place")
    )
    return join_splittable(members, buckets, ["bucket"])


def _find_collisions(
    line_units: DataFrame, collision_buckets: DataFrame, rule: DedupConfig
) -> tuple[DataFrame, ...]:
    """Return the ``bucket`` collisions between paragraphs, and those that involve a passage.

    For paragraph collisions, the hub is the member with the most copies, then the shortest, as it
    is the most likely source of the others. For passage collisions, it is the one that ends first.
    """
    # Even a very short line occupies a row and a column of its tile.
    word_count = greatest(
        col("place.end_word") - col("place.first_word"), lit(rule.min_words)
    )
    members = materialize(
        line_units.join(collision_buckets.distinct(), "digest")
        .withColumn("words", word_count)
        .drop("digest")
    )
    start = position("place", "first_word")
    end = position("place", "end_word")
    paragraphs = members.filter("is_paragraph")
    paragraph_collisions = _with_hubs(
        paragraphs, [-col("copies"), "words"], count("*") > 1
    )
    passage_collisions = _with_hubs(
        members, [end, start], F.max("is_passage") & (F.min(end) <= F.max(start))
    )
    follows_hub = (position("hub_place", "end_word") <= start).alias("follows_hub")
    columns = ["bucket", "size", "hub", "content", "words"]
    paragraph_collisions = materialize(
        paragraph_collisions.select(*columns, "is_paragraph")
    )
    passage_collisions = materialize(passage_collisions.select(*columns, follows_hub))
    discard_materialized(members)
    return paragraph_collisions, passage_collisions


def _with_hashes(units: DataFrame, texts: DataFrame, rule: DedupConfig) -> DataFrame:
    """Fetch each unit's shingle ``hashes`` or ``windows``, processing each document once."""
    whole_lines = _is_whole_line_unit().alias("whole_lines")
    word_range = struct("place.first_word", "place.end_word", whole_lines).alias(
        "words"
    )
    units_by_document = units.groupBy(*_document_keys(col("place.document"))).agg(
        collect_list(struct("content", "is_paragraph", word_range)).alias("unit")
    )
    unit_hashes = map_texts(
        texts.sparkSession,
        partial(inner_hashes, rule=rule),
        [col("text"), col("unit.words")],
        "array<struct<hashes: array<long>, is_set: boolean>>",
        _FETCH_BYTES,
    )
    is_line_unit = col("unit.words.whole_lines")
    return (
        top_n_per_group(texts, _BY_DOCUMENT, ["document_hash"], 1)
        .join(units_by_document, _BY_DOCUMENT)
        .select("document", "unit", unit_hashes.alias("found"))
        .select("document", inline(arrays_zip("unit", "found")))
        .select(
            "unit.content",
            "unit.is_paragraph",
            is_line_unit,
            struct("document", "unit.words.first_word", "unit.words.end_word").alias(
                "place"
            ),
            when(is_line_unit, col("found.hashes")).alias("hashes"),
            when(~is_line_unit, col("found.hashes")).alias("windows"),
            "found.is_set",
        )
    )


def _to_nodes(hashed_units: DataFrame) -> DataFrame:
    shingles = when(col("is_set"), col("hashes")).otherwise(array_distinct("hashes"))
    node = col("content").alias("node")
    return hashed_units.select(node, "place", "hashes", shingles.alias("data"))


def _first_position_per_component(
    collisions: DataFrame, paragraphs: DataFrame, rule: DedupConfig
) -> DataFrame:
    """Map each near-duplicate paragraph to the first ``place`` in its connected component."""
    members = collisions.filter("is_paragraph").withColumnRenamed("content", "node")
    nodes = _to_nodes(paragraphs).drop("hashes")
    labels = component_labels(
        link_similar_paragraphs(members, nodes.drop("place"), rule.similarity)
    )
    labelled_nodes = materialize(nodes.drop("data").join(labels, "node"))
    first_positions = labelled_nodes.groupBy("label").agg(F.min("place").alias("place"))
    return join_splittable(
        labelled_nodes.drop("place"), first_positions, ["label"]
    ).select(col("node").alias("content"), "place")


def _first_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return one row per ``content`` with its ``digest``, first ``place`` and ``copies`` count."""
    first_position = F.min("place").alias("place")
    # The same words may form a single line in one occurrence and several lines in another.
    type_flags = ["is_paragraph", "is_passage"]
    content = struct("anchor", "digest").alias("content")
    return materialize(
        occurrences.groupBy("digest", "anchor")
        .agg(
            first_position,
            count("*").alias("copies"),
            *(F.max(flag).alias(flag) for flag in type_flags),
        )
        .select(content, "digest", "copies", *type_flags, "place")
    )


def _find_duplicate_units(
    distinct_units: DataFrame,
    collision_buckets: DataFrame,
    texts: DataFrame,
    rule: DedupConfig,
) -> DataFrame:
    """Return each duplicate unit with its ``first`` position.

    Text that is a duplicate even at that position is given by window ``offsets`` or a word
    ``span``. ``collision_buckets`` lists each ``digest`` in a ``bucket`` shared by distinct units.
    Discards the materialized ``distinct_units``.
    """
    paragraph_collisions, passage_collisions = _find_collisions(
        distinct_units.filter(_is_whole_line_unit()), collision_buckets, rule
    )
    colliding_digests = paragraph_collisions.select("content.digest").union(
        passage_collisions.select("content.digest")
    )
    candidates = distinct_units.filter(_is_whole_line_unit()).join(
        colliding_digests, "digest", "left_semi"
    )
    candidates = candidates.union(
        distinct_units.filter(~_is_whole_line_unit()).join(
            collision_buckets, "digest", "left_semi"
        )
    )
    hashed_units = materialize(_with_hashes(candidates, texts, rule))
    exact_duplicates = materialize(
        distinct_units.filter(col("copies") > 1).select("content", "place")
    )
    discard_materialized(distinct_units)
    windows = repeated_windows(hashed_units.filter(~col("whole_lines")))
    spans = find_matching_spans(
        passage_collisions.withColumnRenamed("content", "node"),
        _to_nodes(hashed_units.filter("whole_lines")),
        rule,
    )
    duplicate_units = materialize(
        _first_position_per_component(
            paragraph_collisions, hashed_units.filter("is_paragraph"), rule
        )
        .unionByName(exact_duplicates)
        .unionByName(windows, allowMissingColumns=True)
        .unionByName(
            spans.withColumnRenamed("node", "content"), allowMissingColumns=True
        )
        .groupBy("content.digest", "content.anchor")
        .agg(
            F.min("place").alias("first"),
            flatten(collect_list("offsets")).alias("offsets"),
            F.min("span").alias("span"),
        )
    )
    discard_materialized(
        exact_duplicates,
        paragraph_collisions,
        passage_collisions,
        hashed_units,
        spans,
        windows,
    )
    return duplicate_units


def find_duplicate_ranges(
    docs: DataFrame, rule: DedupConfig = DedupConfig()
) -> DataFrame:
    """Return ``cuts``, possibly overlapping word ranges, for each ``document`` with duplicate text.

    Ranges flagged ``whole_lines`` cover every line they touch, and apply only where those lines
    form a run of at least ``min_words`` words.
    """
    texts = docs.select(
        *_document_keys(document_key()), text_or_empty("text").alias("text")
    )
    scanned, scan_size = scan_units(texts, rule)
    pass_results = list(map(materialize, find_shared_buckets(scanned, scan_size)))
    shared = reduce(DataFrame.union, pass_results)
    occurrences = _find_candidate_occurrences(scanned, shared)
    discard_materialized(scanned)
    collision_buckets = shared.filter(isnotnull("bucket"))
    duplicate_units = _find_duplicate_units(
        _first_occurrences(occurrences), collision_buckets, texts, rule
    )
    discard_materialized(*pass_results)

    def word_range(first: Column, end: Column) -> Column:
        return struct(
            first.alias("first"),
            end.alias("end"),
            _is_whole_line_unit().alias("whole_lines"),
        )

    start = col("place.first_word")
    follows_first = position("first", "end_word") <= position("place", "first_word")
    is_full_duplicate = when(_is_whole_line_unit(), follows_first).otherwise(
        col("place.document") != col("first.document")
    )
    span = word_range(start + col("span.first"), start + col("span.end"))
    window = word_range(start + col("offset"), start + col("offset") + rule.min_words)
    removal_range = (
        when(col("goes_whole"), word_range(start, col("place.end_word")))
        .when(isnotnull("span"), span)
        .otherwise(window)
    )
    is_single_range = col("goes_whole") | isnotnull("span")
    offsets = when(is_single_range, array(lit(0))).otherwise(col("offsets"))
    ranges = materialize(
        join_splittable(occurrences, duplicate_units, ["digest", "anchor"])
        .withColumn("goes_whole", is_full_duplicate)
        .withColumn("offset", explode(offsets))
        .select(*_document_keys(col("place.document")), removal_range.alias("cut"))
        .groupBy(_BY_DOCUMENT)
        .agg(collect_set("cut").alias("cuts"))
        .drop("document_hash")
    )
    discard_materialized(occurrences, duplicate_units)
    return ranges


def _remove_ranges(texts: pa.Array, cuts: pa.ListArray, min_words: int) -> pa.Array:
    pairs = zip(texts, resolve_removal_ranges(texts, cuts, min_words))
    results = [
        remove_word_ranges(text.as_py(), *ranges) if ranges.size else None
        for text, ranges in pairs
    ]
    return pa.array(results, _CUT_TEXT)


def remove_repeats(docs: DataFrame, rule: DedupConfig = DedupConfig()) -> DataFrame:
    """Remove duplicate content from ``text``, and add ``removed_words`` and ``removed_spans``.

    Two kinds of content are removed. The first is any run of adjacent duplicate lines totalling at
    least ``min_words`` words. A line of any length is a duplicate if it is connected to an earlier
    line by the Jaccard similarity of its shingles, or if it lies in the shared part of a passage of
    short lines that is similar to earlier text. The second is any run of at least ``min_words``
    words that appears verbatim in an earlier document, ignoring whitespace. Documents are ordered
    by ``doc_id``, nulls last, then by a hash of the text. Spans are zero-based, end-exclusive
    character offsets into the input text. ``docs`` is read three times.

    All other text is unchanged, including nulls, and a copy of an earlier document is kept as a row
    with empty text. Rows with the same id and text count as one document and get the same result.
    Empty input gives empty output, and output columns overwrite existing columns of the same name.
    """
    spark = docs.sparkSession
    # Use shuffled hash joins to avoid a sort when AQE finds no partition above the advisory size.
    hash_join_settings = {
        _HASH_JOIN_SIZE: spark.conf.get(
            _HASH_JOIN_SIZE, spark.conf.get(_PARTITION_SIZE)
        )
    }
    with releasing_shuffles(spark), using_settings(spark, hash_join_settings):
        ranges = find_duplicate_ranges(docs, rule)
    affected_text = when(col("cuts").isNotNull(), to_valid_utf8("row.text"))
    removal_result = map_texts(
        spark,
        partial(_remove_ranges, min_words=rule.min_words),
        [affected_text, col("cuts")],
        from_arrow_type(_CUT_TEXT),
    )
    row = row_as_struct(docs, "removed_words", "removed_spans")
    return (
        docs.select(row.alias("row"), document_key().alias("document"))
        .join(ranges, "document", "left")
        .select("row", removal_result.alias("cut"))
        .withColumn(
            "row", col("row").withField("text", coalesce("cut.text", "row.text"))
        )
        .select(
            "row.*",
            coalesce("cut.removed_words", lit(0)).alias("removed_words"),
            coalesce("cut.removed_spans", array()).alias("removed_spans"),
        )
    )
