"""Collection size time series, with gap and anomaly detection for the daily runs.

Data is aggregated per collection and day first, so window sizes are bounded by the number of days.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    shiftright,
    sort_array,
    try_divide,
    when,
)

from notegauge.functions.dates import date_range, month_start
from notegauge.functions.display import exact_reading_hours
from notegauge.operators.calendar import SNAPSHOT_KEY, window_by_date, stored_dates
from notegauge.operators.reports import (
    labelled_types,
    page_totals,
    snapshot_totals,
    with_reading_hours,
)
from notegauge.settings import WORDS_PER_MINUTE


def snapshot_gaps(history: DataFrame, run_date: date) -> DataFrame:
    """Find missing date ranges between each collection's first snapshot and the run date.

    A gap is open if it reaches the day before the run: the collection may be permanently inactive.
    """
    yesterday = lit(run_date - timedelta(days=1))
    day = col("snapshot_date")
    return (
        stored_dates(history.filter(day <= yesterday))
        .select(
            "collection_id",
            (day + 1).alias("gap_start"),
            coalesce(lead(day).over(window_by_date()) - 1, yesterday).alias("gap_end"),
        )
        .withColumns(
            {
                "missing_days": datediff("gap_end", "gap_start") + 1,
                "is_open": col("gap_end") == yesterday,
            }
        )
        .filter(col("missing_days") > 0)
    )


def classify_snapshot_sizes(
    history: DataFrame,
    min_ratio: float = 0.75,
    max_ratio: float = 1.75,
    window_size: int = 7,
    min_snapshots: int = 3,
) -> DataFrame:
    """Return snapshot totals, with a ``verdict`` for page counts far from the trailing median."""
    trailing_window = window_by_date().rowsBetween(-window_size, -1)
    sizes = col("earlier_sizes")
    count = array_size(sizes)
    median = (sizes[shiftright(count - 1, 1)] + sizes[shiftright(count, 1)]) / 2
    pages = col("total_pages")
    baseline = col("usual_pages")
    anomaly_type = when(pages < min_ratio * baseline, "short").when(
        pages > max_ratio * baseline, "inflated"
    )
    return (
        snapshot_totals(history)
        .withColumn(
            "earlier_sizes", sort_array(collect_list(pages).over(trailing_window))
        )
        .withColumn("usual_pages", when(count >= max(min_snapshots, 1), median))
        .select(
            *SNAPSHOT_KEY, pages, "total_words", baseline, anomaly_type.alias("verdict")
        )
    )


def size_anomalies(history: DataFrame) -> DataFrame:
    """Return snapshots whose size suggests a failed copy or a duplicate run."""
    return (
        classify_snapshot_sizes(history)
        .filter(col("verdict").isNotNull())
        .drop("total_words")
    )


def reading_hours_calendar(
    history: DataFrame, words_per_minute: int = WORDS_PER_MINUTE
) -> DataFrame:
    """Return daily reading hours with missing days forward-filled and a 7-day rolling mean."""
    day = col("snapshot_date")
    fill_until = coalesce(lead(day).over(window_by_date()) - 1, day)
    rolling_window = (
        Window.partitionBy("collection_id").orderBy("calendar_date").rowsBetween(-6, 0)
    )
    return (
        snapshot_totals(history)
        .withColumn("last_covered", fill_until)
        .select(
            "collection_id",
            explode(date_range(day, col("last_covered"))).alias("calendar_date"),
            day.alias("source_date"),
            exact_reading_hours(col("total_words"), words_per_minute).alias(
                "reading_hours"
            ),
        )
        .withColumn("mean_hours_7d", avg("reading_hours").over(rolling_window))
    )


def reading_hours_forecast(
    history: DataFrame,
    run_date: date,
    days: int = 7,
    words_per_minute: int = WORDS_PER_MINUTE,
) -> DataFrame:
    """Extrapolate each collection's least-squares trend for ``days`` days from the run date.

    The fit uses exact integer arithmetic and divides last. This keeps results deterministic and
    avoids precision loss for large collections where the trend approaches zero.
    """
    today = lit(run_date)
    day = datediff("snapshot_date", today).cast("decimal(10)")
    words = col("total_words").cast("decimal(20)")
    n_points = F.count("*")
    trends = (
        snapshot_totals(history.filter(col("snapshot_date") < today))
        .groupBy("collection_id")
        .agg(
            (F.sum(words) * F.sum(day * day) - F.sum(day) * F.sum(day * words)).alias(
                "intercept"
            ),
            (n_points * F.sum(day * words) - F.sum(day) * F.sum(words)).alias("slope"),
            (n_points * F.sum(day * day) - F.sum(day) * F.sum(day)).alias("divisor"),
            n_points.alias("snapshots"),
        )
        .filter(col("snapshots") >= 2)
        .withColumn("forecast_date", explode(date_range(today, today + (days - 1))))
    )
    numerator = col("intercept") + col("slope") * datediff("forecast_date", today)
    predicted_words = greatest(numerator.cast("double") / col("divisor"), lit(0.0))
    return trends.select(
        "collection_id",
        "forecast_date",
        exact_reading_hours(predicted_words, words_per_minute).alias("forecast_hours"),
        "snapshots",
    )


def type_hours_month_end(
    history: DataFrame, words_per_minute: int = WORDS_PER_MINUTE
) -> DataFrame:
    """Return the note type distribution in each collection's last snapshot of every month."""
    day = col("snapshot_date")
    month_window = Window.partitionBy("collection_id", "month")
    totals = (
        labelled_types(history).groupBy(*SNAPSHOT_KEY, "note_type").agg(*page_totals())
    )
    month_ends = (
        totals.withColumn("month", month_start(day))
        .withColumn("month_end", F.max(day).over(month_window))
        .filter(day == col("month_end"))
    )
    return with_reading_hours(month_ends, words_per_minute).select(
        *SNAPSHOT_KEY,
        "note_type",
        "total_pages",
        "reading_hours",
        try_divide("total_words", F.sum("total_words").over(month_window)).alias(
            "word_share"
        ),
    )
