"""Test that k-d tree shards are balanced, compact, numbered contiguously and independent of partitioning."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, date_add, lit

from notegauge.llm.sharding import assign_shards, write_shards
from tests.comparing import get_physical_plan
from tests.llm.corpus import collect_by_doc_id, documents


def make_skewed_rows(n_rows: int = 900) -> list[tuple]:
    rng = random.Random(0)
    random_rows = [
        (
            k,
            "é" * rng.randint(0, 99),
            rng.choice(["en", "de", None]),
            f"site{rng.randrange(9)}",
        )
        for k in range(n_rows // 2)
    ]
    return random_rows + [
        (k, "x" * 90, "en", "hot") for k in range(n_rows // 2, n_rows)
    ]


@pytest.mark.parametrize("shards", [1, 5, 8])
def test_shards_are_balanced_on_skewed_input(spark, shards):
    rows = [
        *make_skewed_rows(),
        (None, None, None, None),
        (3, "same", "en", "hot"),
        (3, "same", "en", "hot"),
    ]
    shard_sizes = defaultdict(int)
    slots_by_shard = defaultdict(list)
    for row in assign_shards(documents(spark, rows), shards=shards).collect():
        shard_sizes[row.shard] += len((row.text or "").encode()) + 1
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(shard_sizes) == list(range(shards))
    assert all(
        abs(size - sum(shard_sizes.values()) / shards) <= 200
        for size in shard_sizes.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sum(map(len, slots_by_shard.values())) == len(rows)


def test_splits_on_widest_dimension_until_target_size_is_reached(spark):
    grid_df = spark.range(256).select(
        col("id").alias("doc_id"),
        (col("id") % 16).cast("double").alias("x"),
        date_add(lit(date(2024, 1, 1)), (col("id") / 16).cast("int")).alias("day"),
    )
    sharded_df = assign_shards(
        grid_df, target_bytes=640, dimensions=["x", "day"], size=lit(10)
    )
    assert collect_by_doc_id(sharded_df, "shard") == {
        k: 2 * (k % 16 >= 8) + (k >= 128) for k in range(256)
    }
    assert "Python" not in get_physical_plan(sharded_df)


def test_median_is_size_weighted_and_null_and_nan_sort_first(spark):
    values = [(None, 1), (float("nan"), 1), (-1e308, 1), (1e307, 2), (1e308, 5)]
    docs = spark.createDataFrame(
        [(k, *v) for k, v in enumerate(values)], "doc_id long, x double, n int"
    )
    sharded_df = assign_shards(docs, shards=2, dimensions=["x"], size=col("n"))
    assert collect_by_doc_id(sharded_df, "shard") == {0: 0, 1: 0, 2: 0, 3: 0, 4: 1}


def test_shard_assignment_is_independent_of_partitioning(spark, settings):
    docs = documents(spark, make_skewed_rows(200))
    baseline = collect_by_doc_id(assign_shards(docs, shards=2), "shard", "slot")
    settings({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_by_doc_id(assign_shards(docs.repartition(7), shards=2), "shard", "slot")
        == baseline
    )


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, make_skewed_rows(120)), shards=2)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=25)
    slots_by_shard = [
        [
            slot
            for file in sorted(shard_dir.glob("*/*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        for shard_dir in tmp_path.glob("shards/shard=*")
    ]
    assert len(slots_by_shard) == 2 and sum(map(len, slots_by_shard)) == 120
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


@pytest.mark.parametrize(
    "options", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 9}, {"shards": 2**21}]
)
def test_rejects_invalid_sharding_options(spark, options):
    with pytest.raises(ValueError):
        assign_shards(documents(spark, [(1, "a")]), **options)
