"""Data quality checks for ingested files, tags, daily snapshots and the change feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from notegauge.operators import (
    history_summaries,
    inventory,
    tag_hygiene,
    timeline,
    versions,
)
from notegauge.operators.measure import note_summaries
from notegauge.plans.validation import validate_files
from notegauge.queries import DEFAULT_RUN_DATE
from notegauge.settings import COMPANION_TYPE_RANKS
from notegauge.sources import scratch
from notegauge.sources.dataset import Dataset, Inputs


def collection_catalog(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """List each collection with its derived names, file count and snapshot date range."""
    dataset = Dataset(spark, inputs)
    return inventory.collection_catalog(
        dataset.folders(), dataset.files(), dataset.history()
    )


def note_file_validation(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Accept valid notes, quarantine hidden, unreadable and empty files, and count by status."""
    files = Dataset(spark, inputs).files_as_stored()
    return validate_files(files, f"{scratch.new_folder(spark, 'validation')}/files")


def filename_collisions(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Find duplicate filenames within each collection."""
    return inventory.filename_collisions(Dataset(spark, inputs).files())


def word_count_audit(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Compare each collection's reported word count and hours with those of its visible words."""
    return inventory.word_count_audit(Dataset(spark, inputs).files())


def tag_line_lint(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Flag notes that do not have exactly one well-formed tag line specifying one type."""
    dataset = Dataset(spark, inputs)
    companion_types = [
        name
        for rank, name in dataset.types_by_rank.items()
        if rank in COMPANION_TYPE_RANKS
    ]
    return tag_hygiene.lint_tag_lines(
        dataset.files(), dataset.note_types, companion_types
    )


def misspelt_note_types(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Find tags that are misspelt note types and count the notes left untyped as a result."""
    dataset = Dataset(spark, inputs)
    return tag_hygiene.misspelt_types(dataset.files(), dataset.note_types)


def tag_case_variants(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Find tags with inconsistent casing and map each variant to the most common spelling."""
    dataset = Dataset(spark, inputs)
    return tag_hygiene.case_variants(dataset.files(), dataset.note_types)


def tag_typo_pairs(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Find likely typos: tag pairs within a collection that have an edit distance of one."""
    dataset = Dataset(spark, inputs)
    return tag_hygiene.typo_pairs(note_summaries(dataset.files(), dataset.note_types))


def tag_palette(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Return each stored tag's label and colour for all charts, and report label collisions."""
    return tag_hygiene.tag_palette(Dataset(spark, inputs).history())


def snapshot_gaps(
    spark: SparkSession, inputs: Inputs | str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find the date ranges with missing snapshots for each collection."""
    return timeline.snapshot_gaps(Dataset(spark, inputs).history(), run_date)


def snapshot_size_anomalies(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Flag snapshots whose row count suggests a failed folder copy or a duplicate daily run."""
    return timeline.size_anomalies(Dataset(spark, inputs).history())


def history_audit(
    spark: SparkSession, inputs: Inputs | str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report stored dates, types and tags that violate current rules, and when they occurred."""
    dataset = Dataset(spark, inputs)
    return history_summaries.audit_history(
        dataset.history(), run_date, dataset.note_types
    )


def sync_health(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Count duplicate, late and future-dated (clock skew) change events per collection."""
    return versions.sync_health(Dataset(spark, inputs).changes())
