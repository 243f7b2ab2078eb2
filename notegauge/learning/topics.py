"""Unsupervised topic modeling on note text, so that untagged notes can be reported on too.

A single note is too short to identify its topic reliably, so Spark ML's k-means runs in two stages.
Notes are first clustered into coarse groups by their hashed, weighted word vectors. Words are then
clustered by their distribution over those groups. The word clusters are the topics, and each note
is assigned one by a weighted vote of its words. Rare and common words are down-weighted rather
than removed by a frequency cutoff.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    max_by,
    pmod,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import StructType

from notegauge.functions.display import reading_hours
from notegauge.functions.literals import nested_literal
from notegauge.operators.skew import (
    join_salted,
    join_splittable,
    shuffle_partitions,
    top_n_per_group,
)
from notegauge.settings import WORDS_PER_MINUTE
from notegauge.sources.parquet import read_parquet, write_new_table
from notegauge.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
    new_folder,
)
from notegauge.sources.task_sizes import scaled_parallelism, using_settings

_GROUPS_PER_TOPIC = 3
_KEYWORDS_PER_TOPIC = 8
# K-means is sensitive to initialization. The vocabulary is small relative to the corpus, so word
# clustering can afford to take the best of several runs.
_KMEANS_RUNS = 6
# Approximate document frequency at which a word's distribution becomes distinguishable from noise.
_SUPPORT_THRESHOLD_NOTES = 20
# Longer notes carry more signal, so their sample weight grows up to this many distinct words.
_FULL_NOTE_WORDS = 300
# Avoids zero vectors, for which cosine distance is undefined.
_EPSILON = 1e-6
# Each stored note explodes into one row per word, so its tables must support small input splits.
_SMALL_ROW_GROUPS = {"parquet.block.size": 2 << 20}
# Number of words that use roughly as much memory as one typical row.
_WORDS_PER_ROW = 3

_NOTE_KEY = ["path_hash", "path_check"]


def _word_weight(doc_freq: Column, num_notes: int) -> Column:
    """Return an IDF-based word weight, which is zero for words in every note or in only one."""
    return (
        log((num_notes + 1) / (doc_freq + 1))
        * (doc_freq - 1)
        / (doc_freq + _SUPPORT_THRESHOLD_NOTES)
    ) ** 2


def _with_note_key(notes: DataFrame) -> DataFrame:
    """Add a 96-bit key of two independent path hashes, so word rows need not carry the path."""
    return notes.withColumns(
        dict(zip(_NOTE_KEY, [xxhash64("file_path"), F.hash("file_path")]))
    )


def _explode_note_words(notes: DataFrame) -> DataFrame:
    return _with_note_key(notes).select(*_NOTE_KEY, explode("words").alias("word"))


def _build_kmeans(
    num_clusters: int, prediction_col: str, tolerance: float, seed: int
) -> KMeans:
    """Build a cosine k-means estimator that runs until all centroids converge within tolerance."""
    return KMeans(
        k=num_clusters,
        predictionCol=prediction_col,
        weightCol="importance",
        distanceMeasure="cosine",
        initSteps=1,
        maxIter=2**31 - 1,
        tol=tolerance,
        seed=seed,
    )


@contextmanager
def _in_deterministic_order(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield the training rows in a deterministic order, so that topics are reproducible.

    K-means samples its initial centroids by row position. Each fit evaluates its input four times,
    so the rows are persisted to avoid repeating the shuffle.
    """
    hashed = rows.select("features", "importance", xxhash64(key).alias("lot"))
    ordered = hashed.repartition(shuffle_partitions(rows), "lot").sortWithinPartitions(
        "lot"
    )
    try:
        ordered.persist(StorageLevel.DISK_ONLY).count()
        yield ordered.drop("lot")
    finally:
        ordered.unpersist()


def _vectorize_notes(
    notes: DataFrame, vocabulary: DataFrame, num_features: int, num_notes: int
) -> DataFrame:
    """Return each note's in-vocabulary ``words`` and their hashed, weighted ``features`` vector.

    Notes with no in-vocabulary words are dropped.
    """

    def to_entry(word: Column, doc_freq: Column) -> Column:
        index = pmod(F.hash(word), lit(num_features))
        return struct(
            index.alias("index"), _word_weight(doc_freq, num_notes).alias("weight")
        )

    max_weight_entries = F.filter(
        "entries",
        lambda entry, i: ~entry["index"].eqNullSafe(get("entries", i + 1)["index"]),
    )
    # No built-in function creates a sparse vector, so write its underlying struct and read it back
    # as a VectorUDT.
    sparse_vector = struct(
        lit(0).cast("byte").alias("type"),
        lit(num_features).alias("size"),
        max_weight_entries["index"].alias("indices"),
        max_weight_entries["weight"].alias("values"),
    )
    vectors = (
        join_splittable(_explode_note_words(notes), vocabulary, ["word"])
        .groupBy(_NOTE_KEY)
        .agg(collect_list("word").alias("words"), collect_list("notes").alias("uses"))
        .withColumn("entries", sort_array(zip_with("words", "uses", to_entry)))
        .withColumn("importance", least(array_size("words"), lit(_FULL_NOTE_WORDS)))
        .select("path_hash", "words", "importance", sparse_vector.alias("features"))
    )
    path = f"{new_folder(notes.sparkSession, 'vectors')}/rows"
    base_schema = write_new_table(vectors, path).drop("features").schema
    return read_parquet(
        notes.sparkSession,
        StructType(list(base_schema)).add("features", VectorUDT()),
        path,
    )


def _build_word_profiles(
    clustered_notes: DataFrame, num_groups: int, num_notes: int
) -> DataFrame:
    """Return each ``word`` with its ``weight`` and scaled observed-minus-expected group counts."""
    counts, group_sizes = materialize_with_metric(
        clustered_notes.select(explode("words").alias("word"), "group")
        .groupBy("word", "group")
        .count()
        .groupBy("word")
        .agg(
            F.sum("count").alias("notes"),
            map_from_entries(collect_list(struct("group", "count"))).alias("by_group"),
        ),
        array(
            *[F.sum(zeroifnull(col("by_group")[group])) for group in range(num_groups)]
        ),
    )
    doc_freq = col("notes")
    profile = transform(
        nested_literal(
            [size / sum(group_sizes) for size in group_sizes], "array<double>"
        ),
        lambda share, group: (
            (zeroifnull(col("by_group")[group]) - share * doc_freq)
            / sqrt(share + _EPSILON)
            + _EPSILON
        ),
    )
    weight = _word_weight(doc_freq, num_notes).alias("weight")
    return counts.select("word", doc_freq, weight, profile.alias("profile"))


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _cluster_words(profiles: DataFrame, topics: int, seed: int) -> DataFrame:
    """Assign each ``word`` a ``topic`` and a ``vote`` weighted by similarity to the centroid."""
    profile = col("profile")
    word_vectors = profiles.withColumns(
        {
            "features": array_to_vector(profile),
            "importance": col("weight") ** 2 * col("notes"),
        }
    )

    def fit_kmeans(run: int) -> KMeansModel:
        return _build_kmeans(topics, "cluster", 0.01, seed + run).fit(ordered)

    with_session = inheritable_thread_target(word_vectors.sparkSession)
    with _in_deterministic_order(word_vectors, "word") as ordered, ThreadPoolExecutor(
        _KMEANS_RUNS
    ) as pool:
        futures = [
            pool.submit(with_session(fit_kmeans), run) for run in range(_KMEANS_RUNS)
        ]
    model = min(
        (future.result() for future in futures), key=lambda m: m.summary.trainingCost
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    projection = _dot(
        profile, nested_literal(centroids, "array<array<double>>")[col("cluster")]
    )
    similarity = greatest(projection, lit(0)) ** 2 / _dot(profile, profile)
    return model.transform(word_vectors).select(
        "word",
        "notes",
        (col("cluster") + 1).alias("topic"),
        (col("weight") * similarity).alias("vote"),
    )


def _assign_topics_by_vote(notes: DataFrame, word_topics: DataFrame) -> DataFrame:
    """Return the top-voted ``topic`` and its ``keywords`` per note key, for notes with any votes."""
    top_words = top_n_per_group(
        word_topics,
        ["topic"],
        [desc(col("vote") * sqrt("notes")), "word"],
        _KEYWORDS_PER_TOPIC,
    )
    keywords = top_words.groupBy("topic").agg(
        sort_array(collect_list(struct("place", "word")))["word"].alias("keywords")
    )
    note_topics = (
        join_splittable(_explode_note_words(notes), word_topics, ["word"])
        .groupBy(*_NOTE_KEY, "topic")
        .agg(F.sum("vote").alias("votes"))
        .groupBy(_NOTE_KEY)
        .agg(max_by("topic", struct("votes", -col("topic"))).alias("topic"))
    )
    return join_salted(note_topics, materialize(keywords), ["topic"], "path_hash")


def assign_topics(
    corpus: DataFrame, topics: int = 20, features: int = 2**14, seed: int = 1
) -> DataFrame:
    """Return the notes with a 1-based ``topic`` number and that topic's ``keywords``.

    ``features`` is the number of hash buckets for the coarse clustering, which fixes the size of
    that model. Words without letters are ignored. Notes with no positive-weight word get topic 0.
    """
    spark = corpus.sparkSession
    num_groups = _GROUPS_PER_TOPIC * topics
    defaults = {"topic": lit(0), "keywords": array().cast("array<string>")}
    with using_settings(spark, _SMALL_ROW_GROUPS):
        notes, (num_notes, num_words) = materialize_with_metric(
            corpus, array(count(lit(1)), zeroifnull(F.sum(array_size("words"))))
        )
    with using_settings(spark, _SMALL_ROW_GROUPS), scaled_parallelism(
        spark, num_words // _WORDS_PER_ROW
    ):
        vocabulary, vocabulary_size = materialize_with_count(
            _explode_note_words(notes)
            .groupBy("word")
            .agg(count("*").alias("notes"))
            .filter(
                when(
                    _word_weight(col("notes"), num_notes) > 0,
                    col("word").rlike(r"\p{L}"),
                )
            )
        )
        if not vocabulary_size:
            return notes.drop("words").withColumns(defaults)
        vectors = _vectorize_notes(notes, vocabulary, features, num_notes)
        with _in_deterministic_order(vectors, "path_hash") as ordered:
            model = _build_kmeans(num_groups, "group", 0.05, seed).fit(ordered)
        profiles = materialize(
            _build_word_profiles(model.transform(vectors), num_groups, num_notes)
        )
        note_topics = materialize(
            _assign_topics_by_vote(
                notes, materialize(_cluster_words(profiles, topics, seed))
            )
        )
    return (
        _with_note_key(notes)
        .join(note_topics.hint("merge"), _NOTE_KEY, "left")
        .select("file_path", *notes.drop("file_path", "words").columns, *defaults)
        .withColumns(
            {name: coalesce(name, default) for name, default in defaults.items()}
        )
    )


def hours_by_topic(
    note_topics: DataFrame, words_per_minute: int = WORDS_PER_MINUTE
) -> DataFrame:
    """Aggregate note count, untagged note count, word count and reading hours by topic."""
    return note_topics.groupBy("topic", "keywords").agg(
        count("*").alias("notes"),
        count_if(array_size("tags") == 0).alias("untagged_notes"),
        F.sum("word_count").alias("total_words"),
        reading_hours(F.sum("word_count"), words_per_minute).alias("reading_hours"),
    )
