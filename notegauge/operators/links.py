"""Wiki links between the pages of a collection.

A page groups all notes in a collection that share a name, ignoring case and a trailing '.md'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    monotonically_increasing_id,
)

from notegauge.functions.paths import page_name
from notegauge.functions.text import link_targets
from notegauge.operators import graph
from notegauge.operators.measure import is_note
from notegauge.operators.skew import join_splittable
from notegauge.operators.typos import one_edit_matches
from notegauge.settings import MIN_TYPO_LENGTH
from notegauge.sources.scratch import materialize


def _extract_note_links(files: DataFrame) -> DataFrame:
    return files.filter(is_note()).select(
        "collection_id",
        page_name(col("file_path")).alias("page"),
        link_targets(col("body")).alias("targets"),
    )


def _explode_link_mentions(files: DataFrame) -> DataFrame:
    """Return one row per note and ``linked`` name.

    Every note also gets a self-link, so a single scan of the bodies yields both pages and links.
    """
    linked = explode(array_union(array("page"), "targets")).alias("linked")
    return _extract_note_links(files).select("collection_id", "page", linked)


def _split_pages_and_links(mentions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split mentions into pages, each with a unique ``node`` ID, and distinct outgoing links."""
    mentions_with_ids = materialize(
        mentions.distinct().withColumn("node", monotonically_increasing_id())
    )
    is_self_link = col("page") == col("linked")
    return mentions_with_ids.filter(is_self_link).drop(
        "linked"
    ), mentions_with_ids.filter(~is_self_link).drop("node")


def _edges(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return the source and target node IDs of links that resolve to an existing page."""
    sources = pages.withColumnRenamed("node", "source")
    targets = pages.withColumnsRenamed({"page": "linked", "node": "target"})
    resolved_links = join_splittable(links, targets, ["collection_id", "linked"])
    return join_splittable(resolved_links, sources, ["collection_id", "page"]).select(
        "collection_id", "source", "target"
    )


def page_backlinks(files: DataFrame) -> DataFrame:
    """Compute each page's in-degree and out-degree, excluding self-links, and flag orphans."""
    pages, links = _split_pages_and_links(_explode_link_mentions(files))
    valid_targets = pages.withColumnRenamed("page", "linked")
    resolved_links = join_splittable(
        links, valid_targets, ["collection_id", "linked"], "left_semi"
    )
    endpoints = resolved_links.unpivot(
        "collection_id", ["page", "linked"], "end", "name"
    )
    all_pages = pages.select("collection_id", col("page").alias("name"))
    return (
        endpoints.unionByName(all_pages, allowMissingColumns=True)
        .groupBy("collection_id", col("name").alias("page"))
        .agg(
            count_if(col("end") == "linked").alias("in_links"),
            count_if(col("end") == "page").alias("out_links"),
            (count("end") == 0).alias("is_orphan"),
        )
    )


def _count_link_targets(files: DataFrame) -> DataFrame:
    """For each page or link name (``target``), count its notes (``pages``) and incoming links.

    Pages and links are counted under the same key, which takes one scan and one shuffle.
    """
    names_by_role = _extract_note_links(files).select(
        "collection_id",
        array("page").alias("pages"),
        col("targets").alias("mentions"),
        array_distinct("targets").alias("linking_notes"),
    )
    role_cols = ["pages", "mentions", "linking_notes"]
    return (
        names_by_role.unpivot("collection_id", role_cols, "role", "names")
        .withColumn("target", explode("names"))
        .groupBy("collection_id", "target")
        .agg(*(count_if(col("role") == role).alias(role) for role in role_cols))
    )


def missing_link_targets(files: DataFrame) -> DataFrame:
    """Find link targets with no page in their collection, with mention and linking note counts."""
    return _count_link_targets(files).filter(col("pages") == 0).drop("pages")


def suggest_link_repairs(
    files: DataFrame, min_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Match each missing link target to every page in its collection at edit distance 1."""
    target_counts = materialize(
        _count_link_targets(files).filter(length("target") >= min_length)
    )
    missing_targets = target_counts.filter(col("pages") == 0)
    pages = target_counts.filter(col("pages") > 0)
    return one_edit_matches(missing_targets, pages, "target", ["collection_id"]).select(
        "collection_id",
        "first.target",
        col("second.target").alias("page"),
        "first.mentions",
        "first.linking_notes",
    )


def page_link_rank(
    files: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each page's PageRank within its collection, using a fixed number of iterations.

    A page with no outgoing links distributes its score across all pages, so scores sum to 1.
    """
    pages, links = _split_pages_and_links(_explode_link_mentions(files))
    edges = materialize(_edges(pages, links))
    scores = graph.page_rank(pages, edges, "collection_id", iterations, damping)
    return pages.join(scores, "node").select("collection_id", "page", "score")


def page_link_components(files: DataFrame) -> DataFrame:
    """Return each page's connected component, identified by its minimum page name, and its size."""
    pages, links = _split_pages_and_links(_explode_link_mentions(files))
    labelled_pages = pages.join(
        graph.component_labels(_edges(pages, links)), "node", "left"
    )
    members = materialize(labelled_pages.withColumn("label", coalesce("label", "node")))
    components = members.groupBy("label").agg(
        F.min("page").alias("component"), count("*").alias("component_pages")
    )
    return join_splittable(members, components, ["label"]).select(
        "collection_id", "page", "component", "component_pages"
    )
