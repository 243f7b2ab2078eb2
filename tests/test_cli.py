"""End-to-end tests for each CLI subcommand, from argument parsing to output files."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import month, year

from notegauge.cli import build_parser
from notegauge.plans.file_store import FileStore
from notegauge.plans.live_totals import LiveTotals
from notegauge.queries import daily_sql, live_sql, upkeep_sql
from notegauge.queries.catalog import QUERIES
from notegauge.sources.keyed_table import KeyedTable
from notegauge.sources.schemas import FOLDER_HISTORY
from notegauge.streaming.history import ReadingHoursPerDay, TagGains
from tests.building import BOOKS, RUN_DATE, days_ago, create_df
from tests.comparing import assert_matches_sql, assert_rows_equal, run_sql


@pytest.fixture
def run(spark):
    def run_command(*arguments):
        args = build_parser().parse_args([str(argument) for argument in arguments])
        args.run(spark, args)

    return run_command


def test_daily_job_appends_to_migrated_legacy_history(spark, run, tmp_path):
    legacy_dir = tmp_path / "pages_metrics"
    history_dir = tmp_path / "history"
    pages_dir = tmp_path / "my pages"
    legacy_df = create_df(
        spark, [(days_ago(9), "a.md", 1, BOOKS, ["x"])], FOLDER_HISTORY
    )
    by_month_df = legacy_df.withColumns({"year": year("date"), "month": month("date")})
    by_month_df.write.partitionBy("year", "month").parquet(str(legacy_dir))
    pages_dir.mkdir()
    (pages_dir / "a.md").write_text(f"- Tags:: #{BOOKS}, #x", encoding="utf-8")

    run("migrate", f"--folder-table=1={legacy_dir}", "--target", history_dir)
    run(
        *(
            "daily",
            f"--folder=1={pages_dir}",
            "--history",
            history_dir,
            "--run-date",
            RUN_DATE,
        ),
        *("--reports", tmp_path / "reports", "--charts", tmp_path / "charts"),
        *("--register", "vault", "continued"),
    )

    assert spark.table("vault.continued").count() == 2
    gains_df = spark.read.parquet(f"{tmp_path}/reports/tag_gain")
    assert_rows_equal(gains_df.select("tag", "gain"), [("x", 3)])
    charts = [path.name for path in (tmp_path / "charts/1").iterdir()]
    assert len(charts) == 6 and all(
        name.endswith("_for_my_pages.svg") for name in charts
    )


def test_imported_vault_table_can_be_streamed(spark, run, awkward_dir, tmp_path):
    legacy_dir = tmp_path / "raw_highlights_metrics"
    history_dir = tmp_path / "history"
    legacy_df = create_df(
        spark, [(days_ago(9), "a.md", 7140, None, None)], FOLDER_HISTORY
    )
    legacy_df.write.parquet(f"{legacy_dir}/year=2023/month=12")
    table_args = ["--data", awkward_dir, f"--vault-table=10={legacy_dir}/"]
    run("import", *table_args, "--history", history_dir, "--state", tmp_path / "import")
    run(
        "stream",
        "hours-per-day",
        "--history",
        history_dir,
        "--state",
        tmp_path / "hours",
    )
    assert_rows_equal(
        ReadingHoursPerDay(spark, f"{tmp_path}/hours").read(),
        [(2, days_ago(9), 7140, 0.5)],
    )
    with pytest.raises(SystemExit, match="reads note_changes"):
        run(
            "stream",
            "current-notes",
            "--history",
            history_dir,
            "--state",
            tmp_path / "notes",
        )


def test_daily_dry_run_writes_reports_without_saving_history(
    run, awkward_dir, tmp_path
):
    history_dir = tmp_path / "history"
    run(
        "daily",
        "--data",
        awkward_dir,
        "--history",
        history_dir,
        "--reports",
        tmp_path,
        "--no-save",
    )
    assert len(list(tmp_path.iterdir())) == 6 and not history_dir.exists()


def test_query_prints_or_writes_results(spark, run, awkward_dir, tmp_path, capsys):
    run("query", "note_metrics", "--data", awkward_dir, "--run-date", "2031-05-06")
    assert "2031-05-06" in capsys.readouterr().out
    run("query", "metrics_by_tag", "--data", awkward_dir, "--output", tmp_path / "out")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), daily_sql.METRICS_BY_TAG, awkward_dir
    )
    with pytest.raises(SystemExit, match="does not take a run date"):
        run("query", "metrics_by_tag", "--data", awkward_dir, "--run-date", RUN_DATE)


def test_query_sorts_output(spark, run, awkward_dir, tmp_path):
    sort_args = ["--sort-by", "reading_hours", "--descending"]
    run(
        "query",
        "metrics_by_tag",
        "--data",
        awkward_dir,
        *sort_args,
        "--output",
        tmp_path / "out",
    )
    hours = pq.read_table(tmp_path / "out")["reading_hours"].to_pylist()
    assert hours == sorted(hours, reverse=True) and hours[0] > hours[-1]


def test_daily_job_computes_metrics_from_merged_files(
    spark, run, awkward_dir, tmp_path
):
    store_dir = tmp_path / "files"
    history_dir = tmp_path / "history"
    daily_args = [
        "daily",
        "--data",
        awkward_dir,
        "--store",
        store_dir,
        "--history",
        history_dir,
    ]
    with pytest.raises(FileNotFoundError, match="no files have been stored"):
        run(*daily_args, "--reports", tmp_path / "reports")
    run("merge", "--data", awkward_dir, "--state", store_dir)
    run(*daily_args, "--reports", tmp_path / "reports")
    pages_df = spark.read.parquet(f"{tmp_path}/reports/type_pages").drop("run_date")
    expected_sql = (
        f"SELECT {', '.join(pages_df.columns)} FROM ({live_sql.STREAM_METRICS_BY_TYPE})"
    )
    assert_matches_sql(pages_df, expected_sql, awkward_dir)


def test_query_error_names_missing_input_table(run, tmp_path):
    with pytest.raises(SystemExit, match="reads note_history"):
        run("query", "snapshot_gaps", f"--folder=1={tmp_path}")


def test_rejects_folders_with_duplicate_collection_id(run, tmp_path):
    with pytest.raises(SystemExit, match="id of its own"):
        run(
            "query",
            "note_metrics",
            f"--folder=1={tmp_path}/a",
            f"--folder=1={tmp_path}/b",
        )


def test_query_help_describes_every_report(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in QUERIES.items()
    )


def test_lists_superseded_directories_without_deleting_them(
    spark, run, tmp_path, capsys
):
    table = KeyedTable(spark, str(tmp_path), "id long", ["id"], compact_every=1)
    for version in range(2):
        table.upsert(spark.range(1), version)
    run("superseded", "--table", tmp_path)
    (first_version,) = tmp_path.glob("changes-0-*")
    assert capsys.readouterr().out.split() == [f"file:{first_version}"]


def test_stateful_commands_match_reference_sql(spark, run, awkward_dir, tmp_path):
    run("merge", "--data", awkward_dir, "--state", tmp_path / "files")
    merged_df = FileStore(spark, f"{tmp_path}/files").read()
    assert (
        merged_df.count()
        == run_sql(upkeep_sql.NOTE_CHANGES_MERGE, awkward_dir).num_rows
    )

    run(
        "refresh",
        "--data",
        awkward_dir,
        "--state",
        tmp_path / "tags",
        "--run-date",
        "2024-02-01",
    )
    totals_df = LiveTotals(spark, f"{tmp_path}/tags", "tag").read()
    assert_matches_sql(
        totals_df, upkeep_sql.TAG_TOTALS_INCREMENTAL_REFRESH, awkward_dir
    )

    state_dir = tmp_path / "gains"
    run(
        "stream",
        "tag-gains",
        "--data",
        awkward_dir,
        "--state",
        state_dir,
        "--run-date",
        RUN_DATE,
    )
    live_gains_df = TagGains(spark, str(state_dir), RUN_DATE).read()
    assert_matches_sql(live_gains_df, live_sql.STREAM_TAG_GAINS_7D, awkward_dir)


def test_folder_argument_requires_collection_id(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["daily", "--folder=pages", "--history=h", "--reports=r"]
        )
    assert "COLLECTION_ID=PATH" in capsys.readouterr().err


def test_explicit_config_overrides_session_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/St_Johns"
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
