"""Find and select the snapshot dates of each collection.

Windows here run over one row per collection and day, so the number of days bounds their size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from notegauge.operators.skew import join_salted
from notegauge.sources.scratch import materialize_with_metric

# History columns that identify a snapshot, identify a note, and describe the note's content.
SNAPSHOT_KEY = ("collection_id", "snapshot_date")
NOTE_KEY = ("collection_id", "filename")
CONTENT_COLUMNS = ("word_count", "note_type", "tags")


def window_by_date(*partition_cols: str) -> WindowSpec:
    """Return a window partitioned by ``partition_cols`` and collection, ordered by date."""
    return Window.partitionBy(*partition_cols, "collection_id").orderBy("snapshot_date")


def stored_dates(history: DataFrame) -> DataFrame:
    """Return the distinct snapshot dates of each collection."""
    return history.select(*SNAPSHOT_KEY).distinct()


def latest_dates(history: DataFrame, *periods: Column) -> DataFrame:
    """Return each collection's latest snapshot date, overall or within each given period."""
    latest = F.max("snapshot_date").alias("snapshot_date")
    return history.groupBy("collection_id", *periods).agg(latest)


class SnapshotSelection:
    """A selection of snapshots, one row per collection and date, used to filter the history.

    The selection is materialized eagerly so that the planner knows its actual size and avoids
    shuffling a large history to join a small selection. Partitions of unselected dates are pruned.
    """

    def __init__(self, snapshots: DataFrame) -> None:
        self.listed, self._dates = materialize_with_metric(
            snapshots, collect_set("snapshot_date")
        )

    def on_listed_dates(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the selected dates, regardless of collection."""
        return df.filter(col("snapshot_date").isin(self._dates))

    def rows_by(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Filter ``df`` to the selected dates and join it with the selection on ``join_keys``."""
        return join_salted(self.on_listed_dates(df), self.listed, join_keys, "filename")

    def rows_of(self, history: DataFrame, *extra_keys: str) -> DataFrame:
        """Return the rows of the selected snapshots, with any extra columns of the selection."""
        return self.rows_by(history, [*SNAPSHOT_KEY, *extra_keys])
