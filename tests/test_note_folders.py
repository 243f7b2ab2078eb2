"""Tests for reading and writing note directory trees on disk."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from notegauge.operators.measure import is_note, note_metrics
from notegauge.sources import folder_walk
from notegauge.sources.dataset import Dataset
from notegauge.sources.note_folders import (
    read_collection_trees,
    read_note_folders,
    write_collection_trees,
)
from tests.building import RUN_DATE, create_files_df
from tests.comparing import assert_rows_equal, rows_of


def write_files(root, contents: dict[str, bytes]) -> None:
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)


def test_reads_multiple_folders_in_one_run(spark, tmp_path):
    pages_dir = tmp_path / ".synced/my [vault]/pages"
    highlights_dir = tmp_path / "raw highlights"
    write_files(
        pages_dir,
        {
            "one note.md": b"a b",
            "deep/er/one note.md": b"a b c",
            "100% é+?.md": b"\xef\xbb\xbf",
            "10:30.md": b"a",
            "not really.gz": b"a b",
            "year=2024/x": b"a",
            "zero bytes.md": b"",
            ".hidden.md": b"a",
            "_templates/day.md": b"a",
            "_a=b.md": b"a",
        },
    )
    write_files(highlights_dir, {"one note.md": b"a"})
    files_df = read_note_folders(
        spark, {1: str(pages_dir), 2**40: f"{highlights_dir}/"}
    )
    metrics_df = note_metrics(files_df, RUN_DATE)
    assert_rows_equal(
        metrics_df.select("collection_id", "file_path", "filename", "word_count"),
        [
            (1, "/one%20note.md", "one note.md", 2),
            (1, "/deep/er/one%20note.md", "one note.md", 3),
            (1, "/100%25%20é+%3F.md", "100%25 é+%3F.md", 1),
            (1, "/10:30.md", "10:30.md", 1),
            (1, "/not%20really.gz", "not really.gz", 2),
            (1, "/year=2024/x", "x", 1),
            (2**40, "/one%20note.md", "one note.md", 1),
        ],
    )


def test_nested_folder_is_read_once_per_collection(spark, tmp_path):
    write_files(tmp_path, {"outer.md": b"a", "in/inner.md": b"a"})
    files_df = read_note_folders(spark, {1: str(tmp_path), 2: str(tmp_path / "in")})
    assert_rows_equal(
        files_df.select("collection_id", "file_path"),
        [(1, "/outer.md"), (1, "/in/inner.md"), (2, "/inner.md")],
    )


def test_invalid_utf8_is_replaced_and_timestamps_are_utc(spark, tmp_path):
    # Simulate corrupt input with Latin-1 bytes where UTF-8 is expected.
    write_files(tmp_path, {"a.md": b"caf\xe9 noir"})
    os.utime(tmp_path / "a.md", (0, 86_400))
    files_df = read_note_folders(spark, {1: str(tmp_path)})
    assert_rows_equal(
        files_df.select("body", "modified_at"), [("caf� noir", datetime(1970, 1, 2))]
    )


def test_collection_tree_round_trip_preserves_notes(spark, awkward_dir, tmp_path):
    files_df = Dataset(spark, awkward_dir).files()
    write_collection_trees(files_df, str(tmp_path / "my trees"))
    round_trip_df = read_collection_trees(spark, f"{tmp_path}/my trees/")
    assert_rows_equal(
        round_trip_df.filter(is_note()).drop("modified_at"),
        rows_of(files_df.filter(is_note()).drop("modified_at")),
    )
    written_file_count = sum(path.is_file() for path in tmp_path.rglob("*"))
    assert written_file_count == files_df.filter(col("body").isNotNull()).count()


@pytest.mark.parametrize(
    "paths", [["/../out.md"], ["/a/%2E%2E/b"], ["/a/"], ["/a b", "/a%20b"]]
)
def test_unsafe_or_colliding_paths_fail_before_anything_is_written(
    spark, tmp_path, paths
):
    with pytest.raises(ValueError, match="cannot be laid out"):
        write_collection_trees(
            create_files_df(spark, dict.fromkeys(paths, "x")), str(tmp_path)
        )
    assert list(tmp_path.iterdir()) == []


def test_file_creation_error_fails_job(spark, tmp_path):
    with pytest.raises(Exception, match="too long"):
        write_collection_trees(
            create_files_df(spark, {"/" + "x" * 300: "x"}), str(tmp_path)
        )


def test_collection_directory_name_must_be_collection_id(spark, tmp_path):
    write_files(tmp_path, {"pages/a.md": b"a"})
    with pytest.raises(Exception, match="not named after a collection id"):
        read_collection_trees(spark, str(tmp_path)).collect()


def test_query_plan_does_not_list_individual_note_files(spark, tmp_path):
    write_files(tmp_path, {f"{n % 3}/{n % 7}/{n}.md": b"a" for n in range(300)})
    files_df = read_collection_trees(spark, str(tmp_path))
    assert files_df.filter("body = 'a'").count() == 300
    assert not any(path.endswith(".md") for path in files_df.inputFiles())


def test_folder_walk_matches_binary_file_source(spark, tmp_path, monkeypatch):
    names = [
        "a b%.md",
        "in/x.gz",
        "in/.b",
        "_c/d",
        "_e=f/g",
        "h._COPYING_",
        "in/er/10:30",
    ]
    write_files(tmp_path, {**{name: name.encode() for name in names}, "empty": b""})
    folders = {1: str(tmp_path), 2: str(tmp_path / "in"), 3: str(tmp_path / "_c")}
    walk_rows = rows_of(read_note_folders(spark, folders))
    monkeypatch.setattr(folder_walk, "can_walk", lambda _: False)
    assert len(walk_rows) == 8
    assert_rows_equal(read_note_folders(spark, folders), walk_rows)
