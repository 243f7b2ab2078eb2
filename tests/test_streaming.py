"""The streaming jobs under shuffled arrival, small batches, stops and restarts."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_add

from notegauge.queries import live_sql
from notegauge.sources.dataset import Dataset, stream_parquet
from notegauge.sources.keyed_table import KeyedTable
from notegauge.sources.schemas import NOTE_CHANGES
from notegauge.streaming.activity import HourlyActivity
from notegauge.streaming.history import ReadingHoursPerDay, TagGains
from notegauge.streaming.notes import CurrentNotes, MetricsByType, VersionMetrics
from notegauge.streaming.sessions import EditingSessions
from notegauge.streaming.words_written import WordsWritten
from tests.building import (
    RUN_DATE,
    SCHEMAS,
    create_arrow_table,
    days_ago,
    create_files_df,
    stopping,
)
from tests.comparing import assert_matches_sql, assert_rows_equal

REFERENCE_SQL_BY_JOB = {
    VersionMetrics: live_sql.STREAM_NOTE_METRICS,
    CurrentNotes: live_sql.STREAM_CURRENT_NOTES,
    MetricsByType: live_sql.STREAM_METRICS_BY_TYPE,
    HourlyActivity: live_sql.STREAM_HOURLY_ACTIVITY,
    EditingSessions: live_sql.STREAM_EDITING_SESSIONS,
    WordsWritten: live_sql.STREAM_WORDS_WRITTEN,
    ReadingHoursPerDay: live_sql.STREAM_READING_HOURS_PER_DAY,
    TagGains: live_sql.STREAM_TAG_GAINS_7D,
}


def remove_last_checkpoint_commit(state: Path) -> None:
    """Leave the checkpoint as if the job had died after its last write, before noting it."""
    (commits,) = state.rglob("checkpoint/commits")
    last = max(int(path.name) for path in commits.iterdir() if path.name.isdigit())
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job_class", REFERENCE_SQL_BY_JOB, ids=lambda job_class: job_class.__name__
)
def test_batches_stops_and_replays_do_not_change_the_result(
    spark, awkward_dir, tmp_path, job_class
):
    data = Dataset(spark, awkward_dir)
    state = tmp_path / "state"
    inbox = tmp_path / "inbox"
    table = (
        "note_history"
        if job_class in (ReadingHoursPerDay, TagGains)
        else "note_changes"
    )
    more = {
        MetricsByType: [data.files()],
        WordsWritten: [data.files()],
        TagGains: [RUN_DATE],
    }
    rows = pq.read_table(data.path(table))
    inbox.mkdir()

    def deliver(part: int) -> None:
        pq.write_table(
            rows.take(list(range(part, rows.num_rows, 4))), inbox / f"{part}.parquet"
        )

    def run():
        source = stream_parquet(spark, str(inbox), SCHEMAS[table], files_per_batch=1)
        return job_class(spark, str(state), *more.get(job_class, [])).catch_up(source)

    deliver(0)
    deliver(1)
    run()
    remove_last_checkpoint_commit(state)
    deliver(2)
    deliver(3)
    if job_class is not VersionMetrics:
        stopped_on_purpose = pytest.raises(
            StreamingQueryException, match="Stop: stopped"
        )
        with stopping(KeyedTable, "_write", after=1), stopped_on_purpose:
            run()
    assert_matches_sql(run(), REFERENCE_SQL_BY_JOB[job_class], awkward_dir)


NOON = datetime(2024, 1, 16, 12)


def process_save_events(job, inbox: Path, saves: list[tuple[int, str, str, timedelta]]):
    """Deliver saves given as id, path, body and time after noon, and let the job catch up."""
    rows = [
        (n, 1, path, False, body, NOON + after, NOON) for n, path, body, after in saves
    ]
    inbox.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, NOTE_CHANGES), inbox / f"{saves[0][0]}.parquet"
    )
    return job.catch_up(stream_parquet(job.spark, str(inbox), NOTE_CHANGES))


def test_a_late_change_joins_two_sessions(spark, tmp_path):
    job = EditingSessions(spark, f"{tmp_path}/state")
    inbox, hour = tmp_path / "in", timedelta(hours=1)
    apart = process_save_events(
        job, inbox, [(1, "/a", "x", 0 * hour), (2, "/a", "x", hour)]
    )
    assert_rows_equal(
        apart, [(1, NOON, NOON, 1, 0, 1), (1, NOON + hour, NOON + hour, 1, 0, 1)]
    )
    joined = process_save_events(job, inbox, [(3, "/b", "x", hour / 2)])
    assert_rows_equal(joined, [(1, NOON, NOON + hour, 3, 0, 2)])


def test_a_late_change_corrects_the_delta_of_its_successor(spark, tmp_path):
    job = WordsWritten(
        spark, f"{tmp_path}/state", create_files_df(spark, {"/a": "one"})
    )
    inbox, day = tmp_path / "in", timedelta(days=1)
    today, tomorrow = NOON.date(), NOON.date() + day
    assert_rows_equal(
        process_save_events(job, inbox, [(2, "/a", "one two", day)]),
        [(1, tomorrow, 1, 1, 0)],
    )
    corrected = process_save_events(
        job, inbox, [(1, "/a", "one two three four", 0 * day)]
    )
    assert_rows_equal(corrected, [(1, today, 1, 3, 0), (1, tomorrow, 1, 0, 2)])


def test_gains_for_a_new_run_date_do_not_build_on_those_of_an_old_one(
    spark, awkward_dir, tmp_path
):
    for run_date in (days_ago(5), RUN_DATE):
        job = TagGains(spark, str(tmp_path), run_date)
        job.catch_up(Dataset(spark, awkward_dir).history_stream())
    assert_matches_sql(job.read(), live_sql.STREAM_TAG_GAINS_7D, awkward_dir)


def test_a_job_can_follow_its_source_at_an_interval(spark, awkward_dir, tmp_path):
    job = CurrentNotes(spark, str(tmp_path))
    running = job.start(
        Dataset(spark, awkward_dir).change_stream(), every="100 milliseconds"
    )
    try:
        running.processAllAvailable()
        assert running.isActive
    finally:
        running.stop()
    assert_matches_sql(job.read(), live_sql.STREAM_CURRENT_NOTES, awkward_dir)


def count_scanned_rows(result, folder: str) -> int:
    """How many rows Spark has to take from the files of a folder to compute the result."""
    result.collect()
    leaves = result._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(k) for k in range(leaves.size())]
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if scan.nodeName().startswith("Scan parquet")
        and folder in scan.relation().location().rootPaths().toString()
    )


@pytest.mark.parametrize(
    "job_class",
    [MetricsByType, WordsWritten, EditingSessions, TagGains],
    ids=lambda job_class: job_class.__name__,
)
def test_a_batch_of_one_row_reads_little_of_the_stored_tables(
    spark, tmp_path, settings, monkeypatch, job_class
):
    stored_rows = 100_000
    inbox = str(tmp_path / "inbox")
    number = col("id")
    moment = timestamp_add("MINUTE", number, lit("2024-01-16").cast("timestamp_ntz"))
    rows = spark.range(0, stored_rows + 1, 1, 1).withColumns(
        {
            **dict.fromkeys(["change_id", "collection_id"], number),
            **dict.fromkeys(["changed_at", "received_at"], moment),
            **dict.fromkeys(
                ["file_path", "filename", "body", "note_type"], F.hex(number)
            ),
            "is_delete": lit(False),
            "snapshot_date": lit(RUN_DATE),
            "word_count": lit(1),
            "tags": lit(["x"]),
        }
    )
    schema = SCHEMAS["note_history" if job_class is TagGains else "note_changes"]
    more = {EditingSessions: [], TagGains: [RUN_DATE]}.get(
        job_class, [create_files_df(spark, {})]
    )
    job = job_class(spark, str(tmp_path / "state"), *more)

    def deliver(which) -> None:
        rows.filter(which).select(schema.names).write.parquet(inbox, mode="append")
        job.start(stream_parquet(spark, inbox, schema)).awaitTermination()

    def measuring(method):
        def measured(table, *arguments):
            result = method(table, *arguments)
            scanned.append(count_scanned_rows(result, table.path))
            return result

        return measured

    deliver(number < stored_rows)
    scanned = []
    settings({"spark.sql.adaptive.enabled": "false"})
    for name in ("lookup", "read"):
        monkeypatch.setattr(KeyedTable, name, measuring(getattr(KeyedTable, name)))
    deliver(number == stored_rows)
    assert 0 < max(scanned) < stored_rows / 10
