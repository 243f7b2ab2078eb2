"""Command-line interface: one subcommand per job, plus ``query`` to run any report."""

from __future__ import annotations

import inspect
import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from notegauge.plans import maintenance
from notegauge.plans.backfill import backfill_history
from notegauge.plans.daily_run import archive_snapshot, run_daily_stats, write_charts
from notegauge.plans.file_store import FileStore
from notegauge.plans.history_import import import_folder_histories
from notegauge.plans.live_totals import LiveTotals
from notegauge.plans.validation import validate_files
from notegauge.queries.catalog import QUERIES
from notegauge.session import build_session
from notegauge.settings import WORDS_PER_MINUTE
from notegauge.sources.dataset import Dataset, Inputs, MissingInput
from notegauge.sources.filesystem import exists
from notegauge.sources.history_table import (
    HistoryTable,
    MonthlyArchive,
    read_folder_history,
    read_vault_table,
)
from notegauge.sources.keyed_table import superseded_folders
from notegauge.sources.note_folders import write_collection_trees
from notegauge.streaming.activity import HourlyActivity
from notegauge.streaming.history import ReadingHoursPerDay, TagGains
from notegauge.streaming.job import StreamJob
from notegauge.streaming.notes import CurrentNotes, MetricsByType, VersionMetrics
from notegauge.streaming.sessions import EditingSessions
from notegauge.streaming.words_written import WordsWritten

_CHANGE_STREAMS: dict[str, Callable[[Dataset, Namespace], StreamJob]] = {
    "note-metrics": lambda data, args: VersionMetrics(
        data.spark, args.state, data.note_types
    ),
    "current-notes": lambda data, args: CurrentNotes(data.spark, args.state),
    "metrics-by-type": lambda data, args: MetricsByType(
        data.spark, args.state, data.files(), data.note_types
    ),
    "hourly-activity": lambda data, args: HourlyActivity(data.spark, args.state),
    "editing-sessions": lambda data, args: EditingSessions(data.spark, args.state),
    "words-written": lambda data, args: WordsWritten(
        data.spark, args.state, data.files()
    ),
}
_HISTORY_STREAMS: dict[str, Callable[[Dataset, Namespace], StreamJob]] = {
    "hours-per-day": lambda data, args: ReadingHoursPerDay(data.spark, args.state),
    "tag-gains": lambda data, args: TagGains(data.spark, args.state, args.run_date),
}

_HISTORY_REWRITES: dict[
    str, Callable[[HistoryTable, HistoryTable, Namespace], DataFrame]
] = {
    "drop-duplicates": lambda source, target, args: maintenance.repair_duplicates(
        source, target
    ),
    "fill-short": lambda source, target, args: maintenance.repair_short_snapshots(
        source, target
    ),
    "clean-tags": lambda source, target, args: maintenance.reclean_tags(source, target),
    "add-type": lambda source, target, args: maintenance.add_note_type(
        source, target, args.tag
    ),
    "thin": lambda source, target, args: maintenance.apply_retention(
        source, target, args.totals, args.run_date
    ),
    "compact": lambda source, target, args: maintenance.compact_to_intervals(
        source, target.path
    ),
    "expand": lambda source, target, args: maintenance.expand_intervals(
        source.path, target
    ),
}


def _show(df: DataFrame) -> None:
    df.show(truncate=60)


@contextmanager
def _exit_on_missing_input(args: Namespace) -> Iterator[None]:
    try:
        yield
    except MissingInput as exc:
        raise SystemExit(f"{args.name}: {exc}") from exc


def _build_inputs(args: Namespace) -> Inputs:
    folders = dict(args.folder or [])
    if len(folders) < len(args.folder or []):
        raise SystemExit("each --folder needs a collection id of its own")
    return Inputs(args.data, folders, args.history, args.note_type)


def _run_daily(spark: SparkSession, args: Namespace) -> None:
    """Compute note metrics, save the daily snapshot and write the six reports."""
    data = Dataset(spark, _build_inputs(args))
    reports = run_daily_stats(
        spark,
        FileStore(spark, args.store) if args.store else data.files(),
        args.history,
        args.reports,
        args.run_date,
        words_per_minute=args.words_per_minute,
        note_types=data.note_types,
        save=args.save,
    )
    if args.register and args.save:
        HistoryTable(spark, args.history).register(*args.register)
    if args.charts:
        write_charts(reports, data.folders(), args.charts)


def _run_archive(spark: SparkSession, args: Namespace) -> None:
    """Compute note metrics and append the daily snapshot to a history in year/month partitions."""
    data = Dataset(spark, _build_inputs(args))
    archive = MonthlyArchive(spark, args.history)
    archive_snapshot(data.files(), archive, args.run_date, data.note_types)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows of a report, or write it to a new Parquet folder."""
    query, options = QUERIES[args.name], {}
    if "run_date" in inspect.signature(query).parameters:
        options["run_date"] = args.run_date or date.today()
    elif args.run_date:
        raise SystemExit(f"{args.name} does not take a run date")
    with _exit_on_missing_input(args):
        result = query(spark, _build_inputs(args), **options)
    if args.sort_by:
        result = result.orderBy(args.sort_by, ascending=not args.descending)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _run_validate(spark: SparkSession, args: Namespace) -> None:
    """Validate the ingested files, splitting them into accepted notes and quarantined files."""
    _show(validate_files(Dataset(spark, args.data).files_as_stored(), args.output))


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Export the file table to a new folder, with one directory tree per collection."""
    if exists(spark, args.output):
        raise SystemExit(f"{args.output} exists, and notes in it might be written over")
    write_collection_trees(Dataset(spark, args.data).files(), args.output)


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing daily snapshots from the last copy of the files and subsequent changes."""
    data = Dataset(spark, args.data)
    history = HistoryTable(spark, args.history)
    backfill_history(
        data.files(), data.changes(), history, args.first, args.last, data.note_types
    )


def _run_migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate a history from year/month partitions to a table partitioned by date."""
    if args.source:
        source = HistoryTable(spark, args.source).read(must_exist=True)
    else:
        tables = (
            read_folder_history(spark, path, coll_id)
            for coll_id, path in args.folder_table
        )
        source = reduce(DataFrame.unionByName, tables)
    maintenance.migrate_layout(source, HistoryTable(spark, args.target))


def _run_import(spark: SparkSession, args: Namespace) -> None:
    """Import snapshots from legacy per-folder tables, skipping those already in the history."""
    data = Dataset(spark, args.data)
    history = HistoryTable(spark, args.history)
    tables = [
        read_vault_table(spark, path, vault_id)
        for vault_id, path in args.vault_table or []
    ]
    legacy_history = (
        reduce(DataFrame.unionByName, tables) if tables else data.folder_histories()
    )
    import_report = import_folder_histories(
        legacy_history, data.folders(), history, args.state
    )
    _show(import_report.groupBy("status").count())


def _run_rewrite(spark: SparkSession, args: Namespace) -> None:
    """Write a repaired, downsampled, compacted or expanded copy of the history."""
    source = HistoryTable(spark, args.source)
    target = HistoryTable(spark, args.target)
    _show(_HISTORY_REWRITES[args.edit](source, target, args))


def _run_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge save and delete events into the file store."""
    data = Dataset(spark, args.data)
    store = FileStore(spark, args.state)
    store.start_from(data.files())
    store.merge(data.changes())


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply the changes received before the run date to the stored by-tag report."""
    data = Dataset(spark, args.data)
    totals = LiveTotals(spark, args.state, "tag", data.note_types)
    totals.start_from(data.files())
    applied_days = totals.apply_by_day(data.changes(), before=args.run_date)
    print("days applied:", *applied_days or ["none"])


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a live table from the change log or the history."""
    data = Dataset(spark, Inputs(tables=args.data, history=args.history))
    read_stream = (
        data.change_stream if args.name in _CHANGE_STREAMS else data.history_stream
    )
    with _exit_on_missing_input(args):
        job = (_CHANGE_STREAMS | _HISTORY_STREAMS)[args.name](data, args)
        job.start(read_stream(args.files_per_batch), args.every).awaitTermination()


def _run_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders of a live table that are no longer read and can be expired."""
    for folder in superseded_folders(spark, args.table):
        print(folder)


def _parse_id_path(text: str) -> tuple[int, str]:
    coll_id, _, path = text.partition("=")
    if not coll_id.isdigit() or not path:
        raise ArgumentTypeError(f"expected COLLECTION_ID=PATH, not {text!r}")
    return int(coll_id), path


_PATH_HELP = {
    "data": "folder with the input tables",
    "history": "the history table",
    "reports": "folder for the report tables",
    "output": "folder to write to",
    "source": "the history to read; it is left untouched",
    "target": "the new table to write",
    "totals": "table that keeps the totals of every date",
    "state": "folder with the job's own tables; use the same one to continue",
    "table": "one of the tables that merge, refresh and stream keep",
}
_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_ID_PATH_ARG_OPTIONS = {
    "type": _parse_id_path,
    "action": "append",
    "metavar": "ID=PATH",
}


def _add_path_options(parser: ArgumentParser, *names: str) -> None:
    for name in names:
        parser.add_argument(
            f"--{name}", required=True, metavar="PATH", help=_PATH_HELP[name]
        )


def _add_run_date_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-date", default=date.today(), help="default: today", **_DATE_ARG_OPTIONS
    )


def _add_note_options(parser: ArgumentParser, required: bool = True) -> None:
    group = parser.add_mutually_exclusive_group(required=required)
    group.add_argument(
        "--folder",
        help="a collection's note folder; repeatable",
        **_ID_PATH_ARG_OPTIONS,
    )
    group.add_argument("--data", metavar="PATH", help=_PATH_HELP["data"])
    parser.add_argument(
        "--note-type", action="append", help="repeatable, highest priority first"
    )


def _add_query_options(parser: ArgumentParser) -> None:
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "reports:\n" + "\n".join(
        f"  {name}\n      {query.__doc__}" for name, query in QUERIES.items()
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the reports below"
    )
    _add_note_options(parser, required=False)
    for name in ("history", "output"):
        parser.add_argument(f"--{name}", metavar="PATH", help=_PATH_HELP[name])
    parser.add_argument("--run-date", help="default: today", **_DATE_ARG_OPTIONS)
    parser.add_argument(
        "--sort-by", action="append", metavar="COLUMN", help="repeatable"
    )
    parser.add_argument(
        "--descending", action="store_true", help="sort from the highest down"
    )


def _add_daily_options(parser: ArgumentParser) -> None:
    _add_note_options(parser)
    _add_run_date_option(parser)
    parser.add_argument(
        "--store", metavar="PATH", help="take the files from the state of merge"
    )
    parser.add_argument("--words-per-minute", type=int, default=WORDS_PER_MINUTE)
    parser.add_argument("--no-save", dest="save", action="store_false", help="dry run")
    parser.add_argument(
        "--charts", metavar="PATH", help="also draw the reports as SVG files here"
    )
    parser.add_argument(
        "--register",
        nargs=2,
        metavar=("DATABASE", "TABLE"),
        help="list the history in the catalog",
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = ArgumentParser(
        prog="notegauge", description="Statistics for Markdown notes."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., None], *path_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        _add_path_options(subparser, *path_options)
        return subparser

    _add_daily_options(add_command("daily", _run_daily, "history", "reports"))
    _add_query_options(add_command("query", _run_query))

    archive = add_command("archive", _run_archive, "history")
    _add_note_options(archive)
    _add_run_date_option(archive)

    add_command("validate", _run_validate, "data", "output")
    add_command("export", _run_export, "data", "output")
    add_command("merge", _run_merge, "data", "state")
    add_command("superseded", _run_superseded, "table")
    _add_run_date_option(add_command("refresh", _run_refresh, "data", "state"))

    backfill = add_command("backfill", _run_backfill, "data", "history")
    backfill.add_argument("--first", required=True, **_DATE_ARG_OPTIONS)
    backfill.add_argument("--last", required=True, **_DATE_ARG_OPTIONS)

    sources = add_command(
        "migrate", _run_migrate, "target"
    ).add_mutually_exclusive_group(required=True)
    sources.add_argument("--source", metavar="PATH", help=_PATH_HELP["source"])
    sources.add_argument(
        "--folder-table", help="one folder's own history", **_ID_PATH_ARG_OPTIONS
    )

    add_command("import", _run_import, "data", "history", "state").add_argument(
        "--vault-table",
        help="an older table of a vault; repeatable",
        **_ID_PATH_ARG_OPTIONS,
    )

    rewrites = add_command("rewrite", _run_rewrite).add_subparsers(
        dest="edit", required=True
    )
    for name in _HISTORY_REWRITES:
        _add_path_options(rewrites.add_parser(name), "source", "target")
    rewrites.choices["add-type"].add_argument(
        "--tag", required=True, help="the tag to promote"
    )
    _add_path_options(rewrites.choices["thin"], "totals")
    _add_run_date_option(rewrites.choices["thin"])

    stream = add_command("stream", _run_stream, "state")
    for name in ("data", "history"):
        stream.add_argument(f"--{name}", metavar="PATH", help=_PATH_HELP[name])
    stream.add_argument("name", choices=[*_CHANGE_STREAMS, *_HISTORY_STREAMS])
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, stop once caught up"
    )
    stream.add_argument("--files-per-batch", type=int)
    _add_run_date_option(stream)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("notegauge").setLevel(logging.INFO)
    args.run(build_session(), args)
