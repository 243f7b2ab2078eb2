"""Topic hierarchy: a tag's parents are the tags of the note with the same name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    explode,
    sort_array,
    struct,
)

from notegauge.functions.display import reading_hours
from notegauge.functions.paths import page_name
from notegauge.operators.graph import cycle_labels, relabel, transitive_closure
from notegauge.operators.measure import note_tags
from notegauge.operators.skew import join_splittable
from notegauge.settings import WORDS_PER_MINUTE
from notegauge.sources.scratch import materialize


def _node(name: Column) -> Column:
    return struct("collection_id", name.alias("topic"))


def topic_closure_hours(
    summaries: DataFrame, words_per_minute: int = WORDS_PER_MINUTE
) -> DataFrame:
    """Aggregate note counts and reading hours per tag, including all descendant tags.

    A note counts once per topic, even if multiple paths reach it. Tags in a cycle are reachable
    from the same notes, so each cycle is first collapsed into one ``label``. Notes with the same
    label set are pre-aggregated before being joined to their ancestors.
    """
    tagged_notes = note_tags(
        materialize(
            summaries.select("collection_id", "file_path", "word_count", "tags")
        )
    ).withColumn("node", _node(col("tag")))
    tag_counts = tagged_notes.groupBy("node").agg(count("*").alias("direct_notes"))
    links = tagged_notes.select(
        _node(page_name(col("file_path"))).alias("source"), "node"
    )
    edges = materialize(
        join_splittable(
            links, tag_counts.toDF("source", "notes"), ["source"], "left_semi"
        )
        .select("source", col("node").alias("target"))
        .distinct()
    )
    cycles = materialize(cycle_labels(edges))

    def add_cycle_label(df: DataFrame) -> DataFrame:
        return relabel(df.withColumn("label", col("node")), "label", cycles)

    ancestors = transitive_closure(
        relabel(relabel(edges, "source", cycles), "target", cycles), []
    )
    note_groups = (
        add_cycle_label(tagged_notes)
        .groupBy("file_path", "word_count")
        .agg(sort_array(collect_set("label")).alias("labels"))
        .groupBy("labels")
        .agg(
            F.min("file_path").alias("first_note"),
            count("*").alias("notes"),
            F.sum("word_count").alias("words"),
        )
        .select("first_note", "notes", "words", explode("labels").alias("source"))
    )
    reachable_label = explode(array_compact(array("source", "target")))
    totals = (
        join_splittable(note_groups, ancestors, ["source"], "left")
        .select("first_note", "notes", "words", reachable_label.alias("label"))
        .distinct()
        .groupBy("label")
        .agg(
            F.sum("notes").alias("notes"),
            reading_hours(F.sum("words"), words_per_minute).alias("reading_hours"),
        )
    )
    return join_splittable(add_cycle_label(tag_counts), totals, ["label"]).select(
        "node.*", "direct_notes", "notes", "reading_hours"
    )
