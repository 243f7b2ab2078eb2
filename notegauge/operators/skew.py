"""Ranking and join helpers for skewed data, where one collection, tag or page is a hot key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, xxhash64

# A hot key gets one salt per this many shuffle partitions, clamped to the limits below.
_PARTITIONS_PER_SALT = 100
MIN_SALTS, MAX_SALTS = 4, 32


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows per group, with a 1-based rank in a new ``place`` column.

    Spark applies a limit on ``row_number`` in every map task before the shuffle, so a large group
    is never shuffled in full to a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= limit)


def join_splittable(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join whose skewed partitions adaptive query execution (AQE) can split.

    Spark splits a skewed partition only if both sides read directly from a shuffle and the next
    operator does not reuse their partitioning; a join with an aggregate on the same keys does not
    qualify. Adding a derived join key makes every join qualify without replicating rows. The key
    is a hash, so it is also faster to sort by than the original keys.
    """
    key_hash = xxhash64(*keys)
    left = rows.withColumn("_route", key_hash)
    right = facts.withColumn("_route", key_hash)
    return left.join(right, ["_route", *keys], how).drop("_route")


def _fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the planner's size estimate is within the session's broadcast threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def join_salted(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to the much smaller ``facts``, salting each key across several tasks.

    ``facts`` is broadcast if it is small enough. Otherwise it is replicated once per salt, and the
    salt count scales with the number of shuffle partitions. ``spread_by`` is a column of ``rows``
    that varies within a key; hashing it keeps the salt deterministic across task retries.
    Partitions that remain skewed are split as in ``join_splittable``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted {how} join would repeat unmatched facts")
    if _fits_broadcast(facts):
        return rows.join(broadcast(facts), list(keys), how)
    num_salts = min(
        MAX_SALTS, max(MIN_SALTS, shuffle_partitions(rows) // _PARTITIONS_PER_SALT)
    )
    left = rows.withColumn("_salt", pmod(F.hash(spread_by), lit(num_salts)))
    right = facts.withColumn("_salt", explode(sequence(lit(0), lit(num_salts - 1))))
    return left.join(right, [*keys, "_salt"], how).drop("_salt")
