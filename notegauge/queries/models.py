"""Machine learning queries over note text and tag co-occurrence."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from notegauge.learning.corpus import build_corpus
from notegauge.learning.tag_suggestion import suggest_tags
from notegauge.learning.themes import tag_themes
from notegauge.learning.topics import assign_topics, hours_by_topic
from notegauge.learning.type_prediction import predict_types
from notegauge.operators.measure import note_summaries
from notegauge.queries import DEFAULT_RUN_DATE
from notegauge.sources.dataset import Dataset, Inputs

# Hold out the last two weeks of notes from training for model evaluation.
HELD_OUT = timedelta(days=14)


def note_type_prediction(
    spark: SparkSession, inputs: Inputs | str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Predict a type for each untyped or recent note, training on older typed notes."""
    dataset = Dataset(spark, inputs)
    return predict_types(
        build_corpus(dataset.files(), dataset.note_types), run_date - HELD_OUT
    )


def tag_suggestions(
    spark: SparkSession, inputs: Inputs | str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Suggest three tags for each untagged or recent note, training on older tagged notes."""
    dataset = Dataset(spark, inputs)
    return suggest_tags(
        build_corpus(dataset.files(), dataset.note_types), run_date - HELD_OUT
    )


def note_topic_discovery(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Discover topics in note text and return their keywords, note counts and reading hours."""
    return hours_by_topic(assign_topics(build_corpus(Dataset(spark, inputs).files())))


def tag_communities(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Return each tag with its theme and that theme's note count and reading hours."""
    dataset = Dataset(spark, inputs)
    return tag_themes(note_summaries(dataset.files(), dataset.note_types))
