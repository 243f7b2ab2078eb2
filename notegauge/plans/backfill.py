"""Backfill missed daily runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from notegauge.operators.versions import snapshots_between
from notegauge.settings import NOTE_TYPES
from notegauge.sources.history_table import HistoryTable


def backfill_history(
    files: DataFrame,
    changes: DataFrame,
    history: HistoryTable,
    start_date: date,
    end_date: date,
    note_types: Sequence[str] = NOTE_TYPES,
) -> None:
    """Rebuild snapshots for an inclusive date range from the last copy and subsequent changes.

    File contents are read once for the whole range. Each date is overwritten in the history, so
    the backfill is idempotent: all or part of the range can be rerun after an interruption.
    """
    if end_date < start_date:
        raise ValueError(f"the range {start_date} to {end_date} is empty")
    dates = [
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ]
    snapshots = snapshots_between(files, changes, start_date, end_date, note_types)
    history.replace_dates(snapshots, dates)
