"""Shard documents with a k-d tree over their metadata, using only built-in DataFrame operations.

Each node is split at the size-weighted median of its widest dimension until the leaves reach the
target size. Shards are therefore balanced and cover narrow metadata ranges, so a reader filtering
by language or length can skip most of them. All nodes at a level are split together by aggregating
a narrow table of points; a node's rows are never sorted or collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    get,
    greatest,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from notegauge.llm.columns import text_or_empty, row_as_struct
from notegauge.operators.skew import shuffle_partitions
from notegauge.sources.scratch import materialize, materialize_with_metric

DIMENSIONS = ("lang", "source", "n_chars")

# Cap the number of leaves, because tables with one row per node are broadcast.
MAX_SHARDS = 1 << 20

# A point's split key on an axis is its coordinate followed by a hash of its id. The hash breaks
# ties, so that many rows with the same value can still be split.
_COORDINATE_BITS = 30
_TIE_BITS = 32
_HISTOGRAM_BINS = 4096
_RUNS_PER_PARTITION = 8


def stored_size(text: Column | str = "text") -> Column:
    """Return a text's size in a shard, in bytes: its UTF-8 length plus one separator."""
    return octet_length(text_or_empty(text)).cast("long") + 1


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _dimension_coordinate(docs: DataFrame, dimension: str) -> Column:
    """Return a finite double or null. Numbers and times keep their order; categories are hashed."""
    value = col(dimension)
    data_type = docs.select(dimension).schema[0].dataType
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return value.cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        return when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
    return xxhash64(value).cast("double")


def _init_root_node(points: DataFrame, bounds: Row, shards: int) -> DataFrame:
    """Scale all dimensions to one integer range, nulls lowest, and assign every point to the root.

    A node is identified by its first ``shard`` and its number of ``leaves``.
    """
    coordinates = []
    for axis, (low, high) in enumerate(zip(bounds.lows, bounds.highs)):
        low = lit(low).cast("double") / 2
        high = lit(high).cast("double") / 2
        normalized = try_divide(col("positions")[axis] / 2 - low, high - low)
        coordinates.append(
            coalesce(floor(normalized * (2**_COORDINATE_BITS - 1)), lit(0))
        )
    # Always zero. A literal join key would cause nested loop joins.
    root = shiftright("tie", _TIE_BITS).cast("int")
    return points.withColumns(
        {"coordinates": array(*coordinates), "shard": root, "leaves": lit(shards)}
    )


def _split_key() -> Column:
    return shiftleft(get("coordinates", col("axis")), _TIE_BITS) + col("tie")


def _widest_axes(points: DataFrame, dimensions: int) -> DataFrame:
    """Return each internal node's widest ``axis``, key range and bytes ``wanted`` on the left."""
    coordinates = [col("coordinates")[axis] for axis in range(dimensions)]
    widths = zip_with("lows", "highs", lambda low, high: high - low)
    return (
        points.filter(col("leaves") > 1)
        .groupBy("shard", "leaves")
        .agg(
            F.sum("size").alias("size"),
            array(*map(F.min, coordinates)).alias("lows"),
            array(*map(F.max, coordinates)).alias("highs"),
        )
        .withColumn("axis", array_position(widths, array_max(widths)).cast("int") - 1)
        .select(
            "shard",
            "axis",
            shiftleft(col("lows")[col("axis")], _TIE_BITS).alias("low"),
            (shiftleft(col("highs")[col("axis")] + 1, _TIE_BITS) - 1).alias("high"),
            ceil(
                col("size") * (_integer_divide(col("leaves"), 2) / col("leaves"))
            ).alias("wanted"),
        )
    )


def _median_bin(bins: Column) -> Column:
    """Return the first bin where the cumulative size reaches ``wanted``.

    ``bins`` must be sorted by key. In the result, ``wanted`` is the bytes needed from that bin.
    """

    def advance_bin(acc: Column, next_bin: Column) -> Column:
        remaining = acc["wanted"] - acc["size"]
        return when(remaining > 0, next_bin.withField("wanted", remaining)).otherwise(
            acc
        )

    return aggregate(F.slice(bins, 2, _HISTOGRAM_BINS), bins[0], advance_bin)


def _narrow_key_ranges(points: DataFrame, ranges: DataFrame) -> DataFrame:
    """Narrow each node's key range to the histogram bin that contains its weighted median."""
    bin_width = _integer_divide(col("high") - col("low"), _HISTOGRAM_BINS) + 1
    histogram = sort_array(collect_list(struct("low", "high", "size", "wanted")))
    return (
        points.join(
            broadcast(ranges.select("shard", "axis", "low", "high", "wanted")), "shard"
        )
        .filter(_split_key().between(col("low"), col("high")))
        .groupBy(
            "shard",
            "axis",
            "wanted",
            _integer_divide(_split_key() - col("low"), bin_width),
        )
        .agg(
            F.sum("size").alias("size"),
            F.min(_split_key()).alias("low"),
            F.max(_split_key()).alias("high"),
        )
        .groupBy("shard", "axis")
        .agg(histogram.alias("bins"))
        .withColumn("median", _median_bin(col("bins")))
        .select("shard", "axis", "median.*")
    )


def _find_median_splits(points: DataFrame, dimensions: int) -> DataFrame:
    """Return each internal node's ``axis`` and the first key right of its exact weighted median."""
    ranges = _widest_axes(points, dimensions)
    unresolved = True
    while unresolved:
        ranges, unresolved = materialize_with_metric(
            _narrow_key_ranges(points, ranges), count_if(col("low") < col("high"))
        )
    median_goes_left = 2 * col("wanted") >= col("size")
    return ranges.select(
        "shard", "axis", (col("low") + median_goes_left.cast("int")).alias("cut")
    )


def _assign_child_nodes(points: DataFrame, splits: DataFrame) -> DataFrame:
    """Assign each point to a child node. Leaves have no split, so their points are unchanged."""
    goes_right = _split_key() >= col("cut")
    left_leaves = _integer_divide(col("leaves"), 2).cast("int")
    child_columns = {
        "shard": col("shard") + when(goes_right, left_leaves).otherwise(0),
        "leaves": when(goes_right, col("leaves") - left_leaves)
        .when(~goes_right, left_leaves)
        .otherwise(col("leaves")),
    }
    return (
        points.join(broadcast(splits), "shard", "left")
        .withColumns(child_columns)
        .drop("axis", "cut")
    )


def _with_slots(rows: DataFrame, points: DataFrame, shards: int) -> DataFrame:
    """Number each shard's rows in hash order, split into short runs to keep tasks small."""
    num_runs = math.ceil(
        min(MAX_SHARDS, _RUNS_PER_PARTITION * shuffle_partitions(rows)) / shards
    )
    run_id = shiftright(col("tie") * num_runs, _TIE_BITS)
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("run")) - col(
        "count"
    )
    run_offsets = points.groupBy("shard", run_id.alias("run")).count()
    run_offsets = materialize(run_offsets.select("shard", "run", offset.alias("start")))
    row_num = row_number().over(
        Window.partitionBy("shard", "run").orderBy("tie", "id", "size")
    )
    return (
        rows.withColumn("run", run_id)
        .join(broadcast(run_offsets), ["shard", "run"])
        .withColumn("slot", col("start") + row_num - 1)
    )


def assign_shards(
    docs: DataFrame,
    target_bytes: int | None = None,
    shards: int | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and its contiguous ``slot`` within that shard, both zero-based.

    Pass either ``target_bytes`` per shard or the total number of ``shards``. A node with an odd
    number of leaves is split in proportion to its children's leaf counts. Shard sizes deviate from
    the mean by little more than the largest row, so with very few rows some shards may be empty.
    ``size`` defaults to ``stored_size()``; null sizes and sizes below 1 are treated as 1. ``docs``
    is read twice.

    Null is a distinct category, and null or non-finite numbers sort first. If dimensions are
    equally wide, the first is split. Ties between rows with equal metadata are broken by a hash of
    ``doc_id`` and size, so duplicate rows share a shard but get separate slots. Empty input gives
    empty output. The two output columns overwrite any with the same names.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError("give either target_bytes or shards, as a positive number")
    if not dimensions:
        raise ValueError("name at least one dimension")
    size = greatest((stored_size() if size is None else size).cast("long"), lit(1))
    rows = docs.select(
        row_as_struct(docs, "shard", "slot").alias("row"),
        col("doc_id").alias("id"),
        size.alias("size"),
        array(*[_dimension_coordinate(docs, name) for name in dimensions]).alias(
            "positions"
        ),
        shiftrightunsigned(xxhash64("doc_id", size), 64 - _TIE_BITS).alias("tie"),
    )
    positions = [col("positions")[axis] for axis in range(len(dimensions))]
    points, stats = materialize_with_metric(
        rows.select("size", "positions", "tie"),
        struct(
            F.sum("size").alias("size"),
            array(*map(F.min, positions)).alias("lows"),
            array(*map(F.max, positions)).alias("highs"),
        ),
    )
    shards = shards or math.ceil((stats.size or 1) / target_bytes)
    if shards > MAX_SHARDS:
        raise ValueError(
            f"{shards} shards are more than the {MAX_SHARDS} that are supported"
        )

    rows = _init_root_node(rows, stats, shards)
    points = _init_root_node(points, stats, shards)
    for _ in range(math.ceil(math.log2(shards))):
        splits = _find_median_splits(points, len(dimensions))
        rows = _assign_child_nodes(rows, splits)
        points = _assign_child_nodes(points, splits)
    return _with_slots(rows, points, shards).select("row.*", "shard", "slot")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write sharded rows in slot order to a new directory, partitioned as ``shard=N/part=M``."""
    (
        sharded_df.withColumn("part", _integer_divide(col("slot"), rows_per_file))
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "slot")
        .write.parquet(path, mode="errorifexists", partitionBy=["shard", "part"])
    )
