"""Content breakdowns, tag relationships and link graph queries over the current notes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from notegauge.operators import (
    breakdowns,
    lengths,
    links,
    tag_hierarchy,
    tag_sets,
    vaults,
)
from notegauge.operators.measure import parse_notes, note_summaries
from notegauge.operators.related_notes import related_notes
from notegauge.queries import DEFAULT_RUN_DATE, daily
from notegauge.sources.dataset import Dataset, Inputs


def _load_summaries(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    data = Dataset(spark, inputs)
    return note_summaries(data.files(), data.note_types)


def reading_hours_rollup(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Roll up hours and pages by type, with collection and vault subtotals and a grand total."""
    folders = Dataset(spark, inputs).folders()
    return vaults.reading_hours_rollup(daily.note_metrics(spark, inputs), folders)


def tag_type_breakdown(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Return each tag's pages, hours and share of words by note type."""
    return breakdowns.tag_type_breakdown(daily.note_metrics(spark, inputs))


def own_vs_highlights_by_tag(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Compare the volume of original writing and highlights per vault and tag."""
    folders = Dataset(spark, inputs).folders()
    return vaults.own_vs_highlights(_load_summaries(spark, inputs), folders)


def tag_leaderboard_across_vaults(
    spark: SparkSession, inputs: Inputs | str
) -> DataFrame:
    """Return the top 100 tags by vault count, with their note counts and reading hours."""
    folders = Dataset(spark, inputs).folders()
    return vaults.tag_leaderboard(_load_summaries(spark, inputs), folders)


def reading_hours_by_subfolder(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Roll up note counts and reading hours at every subfolder level of a collection."""
    data = Dataset(spark, inputs)
    return breakdowns.subfolder_hours(parse_notes(data.files()), data.folders())


def reading_hours_by_age(
    spark: SparkSession, inputs: Inputs | str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Bucket each collection's hours by last-modified age: week, month, quarter, year or older."""
    return breakdowns.hours_by_age(
        parse_notes(Dataset(spark, inputs).files()), run_date
    )


def note_length_percentiles(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Compute exact note length percentiles per type across all collections."""
    return lengths.length_percentiles(_load_summaries(spark, inputs))


def longest_notes_by_type(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Return the three longest notes per collection and type."""
    return lengths.longest_notes(_load_summaries(spark, inputs))


def nested_tag_rollup(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Roll up note counts and reading hours at every level of nested tags such as a/b/c."""
    return breakdowns.nested_tag_rollup(_load_summaries(spark, inputs))


def topic_closure_hours(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Sum reading hours per topic, including transitive subtopics defined by tags on tag pages."""
    return tag_hierarchy.topic_closure_hours(_load_summaries(spark, inputs))


def tag_cooccurrence(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Return co-occurring tags per collection with their association strength."""
    return tag_sets.tag_cooccurrence(_load_summaries(spark, inputs))


def frequent_tag_sets(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Find frequent itemsets of two to four tags across all notes."""
    return tag_sets.frequent_tag_sets(_load_summaries(spark, inputs))


def related_notes_by_tags(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Return up to five related notes per note, based on shared tags."""
    return related_notes(_load_summaries(spark, inputs))


def page_backlinks(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Count inbound and outbound wiki links per page."""
    return links.page_backlinks(Dataset(spark, inputs).files())


def missing_link_targets(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Return link targets that have no matching page."""
    return links.missing_link_targets(Dataset(spark, inputs).files())


def link_repair_suggestions(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Suggest fixes for broken links at edit distance 1 from an existing page name."""
    return links.suggest_link_repairs(Dataset(spark, inputs).files())


def page_link_rank(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Compute each page's centrality within its collection from inbound wiki links."""
    return links.page_link_rank(Dataset(spark, inputs).files())


def page_link_components(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Find the connected components of each collection's wiki link graph."""
    return links.page_link_components(Dataset(spark, inputs).files())
