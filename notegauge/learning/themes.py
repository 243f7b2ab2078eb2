"""Theme detection: communities of tags that co-occur significantly more often than by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    min_by,
    sqrt,
    struct,
)

from notegauge.functions.display import reading_hours
from notegauge.operators.measure import note_tags
from notegauge.operators.skew import join_splittable
from notegauge.operators.tag_sets import count_tag_pairs
from notegauge.settings import WORDS_PER_MINUTE
from notegauge.sources.scratch import materialize, materialize_with_metric

# Minimum z-score of two tags' co-occurrence count for them to be connected by an edge.
_SIGNIFICANCE = 3.0
# A tag joins a theme only if its total edge weight to it is at least this fraction of the tag's
# note count. This isolates workflow tags such as 'inbox', which co-occur with everything.
_INDEPENDENCE = 0.2


def _build_cooccurrence_edges(notes: DataFrame, num_tagged_notes: int) -> DataFrame:
    """Build symmetric edges between tags, weighted by observed minus expected co-occurrences."""
    expected = col("notes_a") / max(num_tagged_notes, 1) * col("notes_b")
    excess = col("notes_both") - expected

    def build_edge(src: str, dst: str) -> Column:
        return struct(
            col(f"tag_{src}").alias("tag"),
            col(f"notes_{src}").alias("notes"),
            col(f"tag_{dst}").alias("neighbour"),
        )

    return (
        count_tag_pairs(notes, scope=())
        .filter(excess >= _SIGNIFICANCE * sqrt(expected))
        .select(
            inline(array(build_edge("a", "b"), build_edge("b", "a"))),
            # Decimal sums are order-independent, which keeps the themes deterministic.
            excess.cast("decimal(18,3)").alias("weight"),
        )
    )


def sweep(ties: DataFrame, labels: DataFrame) -> DataFrame:
    """Run one label propagation step, returning each ``tag``, its ``label`` and a ``moved`` flag.

    ``ties`` holds the weighted edges. Only tags with a neighbour that changed label in the previous
    step are re-evaluated. Each adopts the label with the highest total edge weight, if that meets
    the ``_INDEPENDENCE`` threshold and the label comes from a more frequent tag than its current one.
    """
    neighbour_labels = labels.withColumnRenamed("tag", "neighbour")
    changed_edges = join_splittable(
        ties, neighbour_labels.filter("moved"), ["neighbour"], "left_semi"
    )
    active_edges = join_splittable(
        ties, changed_edges.select("tag").distinct(), ["tag"], "left_semi"
    )
    candidate_labels = (
        join_splittable(active_edges, neighbour_labels, ["neighbour"])
        .groupBy("tag", "notes", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("tag", "notes")
        .agg(F.max(struct("weight", "label")).alias("winner"))
        .filter(col("winner.weight") >= _INDEPENDENCE * col("notes"))
        .select("tag", col("winner.label").alias("offer"))
    )
    new_label = greatest("label", "offer")
    return labels.join(candidate_labels, "tag", "left").select(
        "tag", new_label.alias("label"), (new_label != col("label")).alias("moved")
    )


def _propagate_labels(ties: DataFrame) -> DataFrame:
    """Run weighted label propagation to convergence, assigning each connected ``tag`` a ``label``.

    Labels increase monotonically, which prevents oscillation and guarantees termination. Each tag
    gets a self-loop with its maximum edge weight, so a single weaker edge cannot change its label.
    """
    self_loops = materialize(
        ties.groupBy("tag", "notes").agg(
            col("tag").alias("neighbour"), F.max("weight").alias("weight")
        )
    )
    all_edges = ties.unionByName(self_loops)
    labels = self_loops.select("tag", struct("notes", "tag").alias("label"))
    labels = labels.withColumn("moved", lit(True))
    changed = True
    while changed:
        labels, changed = materialize_with_metric(
            sweep(all_edges, labels), count_if("moved")
        )
    return labels.select("tag", col("label.tag").alias("label"))


def tag_themes(
    summaries: DataFrame, words_per_minute: int = WORDS_PER_MINUTE
) -> DataFrame:
    """Return each tag with its theme and the theme's tag count, note count and reading hours.

    Themes are detected across all collections by label propagation and named after their most
    frequent tag. A tag without strong edges forms a singleton theme. A note is counted once in each
    theme that contains any of its tags.
    """
    notes, num_tagged_notes = materialize_with_metric(
        summaries.select("file_path", "word_count", "tags"),
        count_if(array_size("tags") > 0),
    )
    labels = _propagate_labels(
        materialize(_build_cooccurrence_edges(notes, num_tagged_notes))
    )
    labelled = materialize(
        join_splittable(note_tags(notes), labels, ["tag"], "left").withColumn(
            "label", coalesce("label", "tag")
        )
    )
    tag_counts = labelled.groupBy("label", "tag").agg(count("*").alias("notes"))
    theme_names = tag_counts.groupBy("label").agg(
        min_by("tag", struct(-col("notes"), "tag")).alias("theme"),
        count("*").alias("theme_tags"),
    )
    theme_totals = (
        labelled.select("label", "file_path", "word_count")
        .distinct()
        .groupBy("label")
        .agg(
            count("*").alias("theme_notes"),
            reading_hours(F.sum("word_count"), words_per_minute).alias(
                "theme_reading_hours"
            ),
        )
    )
    return join_splittable(
        tag_counts, theme_names.join(theme_totals, "label"), ["label"]
    ).select(
        "tag", "notes", "theme", "theme_tags", "theme_notes", "theme_reading_hours"
    )
