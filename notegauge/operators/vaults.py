"""Reports aggregated across the collections of a vault, or across all vaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    desc,
    grouping,
    row_number,
    when,
)

from notegauge.functions import paths
from notegauge.operators.measure import note_tags
from notegauge.operators.reports import labelled_types, page_totals, with_reading_hours
from notegauge.operators.skew import join_salted
from notegauge.settings import WORDS_PER_MINUTE

# Vault folder names for user-authored notes and imported highlights.
OWN_FOLDER = "pages"
HIGHLIGHTS_FOLDER = "raw highlights"


def reading_hours_rollup(
    metrics: DataFrame, folders: DataFrame, words_per_minute: int = WORDS_PER_MINUTE
) -> DataFrame:
    """Roll up totals by type, collection, vault and overall; ``grain`` identifies the level."""
    by_type = (
        labelled_types(metrics)
        .groupBy("collection_id", "note_type")
        .agg(*page_totals())
    )
    levels = ["vault_id", "collection_id", "note_type"]
    grain = (
        when(grouping("vault_id") == 1, "all")
        .when(grouping("collection_id") == 1, "vault")
        .when(grouping("note_type") == 1, "collection")
        .otherwise("type")
    )
    totals = (
        by_type.join(folders, "collection_id", "left")
        .rollup(*(col(level) for level in levels))
        .agg(
            grain.alias("grain"),
            F.sum("total_pages").alias("total_pages"),
            F.sum("total_words").alias("total_words"),
        )
        .select("grain", *levels, "total_pages", "total_words")
    )
    return with_reading_hours(totals, words_per_minute)


def _tag_totals(summaries: DataFrame) -> DataFrame:
    return note_tags(summaries).groupBy("collection_id", "tag").agg(*page_totals())


def own_vs_highlights(summaries: DataFrame, folders: DataFrame) -> DataFrame:
    """Compare note and word counts of authored notes and highlights per vault and tag."""
    folder_lookup = folders.select(
        "collection_id", "vault_id", paths.folder_name(col("root_path")).alias("folder")
    ).filter(col("folder").isin(OWN_FOLDER, HIGHLIGHTS_FOLDER))

    def sum_for_folder(column: str, folder: str) -> Column:
        return F.sum(when(col("folder") == folder, col(column)).otherwise(0))

    return (
        join_salted(
            _tag_totals(summaries), folder_lookup, ["collection_id"], spread_by="tag"
        )
        .groupBy("vault_id", "tag")
        .agg(
            sum_for_folder("total_pages", OWN_FOLDER).alias("own_notes"),
            sum_for_folder("total_pages", HIGHLIGHTS_FOLDER).alias("highlight_notes"),
            sum_for_folder("total_words", OWN_FOLDER).alias("own_words"),
            sum_for_folder("total_words", HIGHLIGHTS_FOLDER).alias("highlight_words"),
            (sum_for_folder("total_words", OWN_FOLDER) / F.sum("total_words")).alias(
                "own_share"
            ),
        )
    )


def tag_leaderboard(
    summaries: DataFrame,
    folders: DataFrame,
    limit: int = 100,
    words_per_minute: int = WORDS_PER_MINUTE,
) -> DataFrame:
    """Return the top tags by vault count.

    Collections missing from ``folders`` contribute their notes but do not add to the vault count.
    """
    sort_order = [desc("vaults"), desc("notes"), asc("tag")]
    top_tags = (
        join_salted(
            _tag_totals(summaries), folders, ["collection_id"], "tag", how="left"
        )
        .groupBy("tag")
        .agg(
            count_distinct("vault_id").alias("vaults"),
            F.sum("total_pages").alias("notes"),
            F.sum("total_words").alias("total_words"),
        )
        .orderBy(sort_order)
        .limit(limit)
    )
    rank = row_number().over(Window.orderBy(*sort_order))
    return with_reading_hours(top_tags, words_per_minute).select(
        rank.alias("place"), "tag", "vaults", "notes", "reading_hours"
    )
