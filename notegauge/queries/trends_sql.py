"""DuckDB reference queries for the ``trends`` module."""

from notegauge.queries.shared_sql import (
    CALENDAR,
    DAILY_TAG_WORDS,
    METRICS_CTES,
    RUN_DATE,
    TYPE_LABEL,
    top_tags_sql,
    hours,
)

# Each note's word count per snapshot, with old and new counts for consecutive snapshots.
_SIZE_STEPS = f"""{CALENDAR},
sizes AS (
    SELECT collection_id, snapshot_date, filename, max(word_count) AS words
    FROM note_history GROUP BY ALL
),
steps AS (
    SELECT *, coalesce(words, 0)::BIGINT - coalesce(old_words, 0) AS delta
    FROM sizes
    FULL JOIN (
        SELECT c.collection_id, c.snapshot_date, filename, words AS old_words
        FROM calendar c
        JOIN sizes s ON s.collection_id = c.collection_id AND s.snapshot_date = c.previous_date
    ) USING (collection_id, snapshot_date, filename)
    JOIN calendar USING (collection_id, snapshot_date)
    WHERE previous_date IS NOT NULL
)"""


def _notes_by_name(table: str) -> str:
    return f"""
SELECT collection_id, filename, max(word_count) AS words,
       list_sort(list_distinct(list_transform(flatten(list(tags)), lambda t: lower(t)))) AS tag_set
FROM {table} GROUP BY 1, 2"""


SNAPSHOT_DIFF = f"""
WITH {METRICS_CTES},
last_snapshot AS (
    SELECT * FROM note_history WHERE snapshot_date < {RUN_DATE}
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY collection_id)
)
SELECT collection_id, filename,
       CASE WHEN o.words IS NULL THEN 'added' WHEN n.words IS NULL THEN 'removed'
            ELSE 'changed' END AS status,
       o.words AS old_words, n.words AS new_words, o.tag_set <> n.tag_set AS tags_changed
FROM ({_notes_by_name("last_snapshot")}) o
FULL JOIN ({_notes_by_name("metrics")}) n USING (collection_id, filename)
WHERE o.words IS DISTINCT FROM n.words OR o.tag_set <> n.tag_set
"""

DAILY_NOTE_CHURN = f"""
WITH {_SIZE_STEPS}
SELECT collection_id, snapshot_date,
       count(*) FILTER (old_words IS NULL) AS added, count(*) FILTER (words IS NULL) AS removed,
       count(*) FILTER (words > old_words) AS grown, count(*) FILTER (words < old_words) AS shrunk,
       sum(greatest(delta, 0))::BIGINT AS words_added,
       sum(greatest(-delta, 0))::BIGINT AS words_removed
FROM steps GROUP BY 1, 2
"""

WRITING_STREAKS = f"""
WITH {_SIZE_STEPS},
writing_days AS (
    SELECT collection_id, snapshot_date, sum(delta) AS words,
           snapshot_date
           - row_number() OVER (PARTITION BY collection_id ORDER BY snapshot_date)::INT AS run
    FROM steps WHERE delta > 0 AND previous_date = snapshot_date - 1 GROUP BY 1, 2
)
SELECT collection_id, min(snapshot_date) AS streak_start, max(snapshot_date) AS streak_end,
       count(*)::INT AS streak_days, sum(words)::BIGINT AS words_added
FROM writing_days GROUP BY collection_id, run
"""

NOTE_LIFECYCLE = f"""
WITH {_SIZE_STEPS}
SELECT collection_id, filename, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(*) AS snapshots, arg_min(words, snapshot_date) AS first_words,
       arg_max(words, snapshot_date) AS last_words, count(*) FILTER (edited) AS edits,
       max(snapshot_date) FILTER (edited) AS last_edit, last_seen = max(latest) AS is_present
FROM (
    SELECT *, max(snapshot_date) OVER (PARTITION BY collection_id) AS latest,
           words <> lag(words) OVER (PARTITION BY collection_id, filename ORDER BY snapshot_date)
               AS edited
    FROM sizes
) GROUP BY 1, 2
"""

NOTE_TYPE_TRANSITIONS = """
WITH typed AS (
    SELECT collection_id, snapshot_date, filename,
           coalesce(arg_min(note_type, type_rank), 'No type') AS to_type
    FROM note_history LEFT JOIN note_types USING (note_type) GROUP BY ALL
)
SELECT collection_id, from_type, to_type, count(*) AS transitions,
       count(DISTINCT filename) AS notes, max(snapshot_date) AS last_date
FROM (
    SELECT *, lag(to_type) OVER (PARTITION BY collection_id, filename ORDER BY snapshot_date)
              AS from_type
    FROM typed
) WHERE from_type <> to_type GROUP BY ALL
"""

NOTE_RENAME_DETECTION = f"""
WITH {_SIZE_STEPS},
signatures AS (
    SELECT s.collection_id, s.snapshot_date, h.word_count,
           list(DISTINCT s.filename) FILTER (s.words IS NULL) AS vanished,
           list(DISTINCT s.filename) FILTER (s.old_words IS NULL) AS appeared
    FROM steps s JOIN note_history h USING (collection_id, filename)
    WHERE (s.words IS NULL AND h.snapshot_date = s.previous_date)
       OR (s.old_words IS NULL AND h.snapshot_date = s.snapshot_date)
    GROUP BY 1, 2, 3, h.note_type, h.tags
)
SELECT collection_id, snapshot_date, vanished[1] AS old_filename, appeared[1] AS new_filename,
       max(word_count) AS word_count
FROM signatures WHERE len(vanished) = 1 AND len(appeared) = 1 GROUP BY ALL
"""

TAG_GAIN_ATTRIBUTION = f"""
WITH {DAILY_TAG_WORDS},
compared AS (
    SELECT collection_id, tag, max(snapshot_date) AS end_date,
           max(snapshot_date) FILTER ({RUN_DATE} - snapshot_date BETWEEN 8 AND 14) AS base_date
    FROM daily SEMI JOIN ({top_tags_sql("gains", "gain", 5)}) USING (collection_id, tag) GROUP BY ALL
)
SELECT collection_id, tag, filename,
       coalesce(sum(word_count) FILTER (snapshot_date = base_date), 0)::BIGINT AS base_words,
       coalesce(sum(word_count) FILTER (snapshot_date = end_date), 0)::BIGINT AS end_words,
       end_words - base_words AS contribution
FROM (SELECT * REPLACE (lower(tag) AS tag) FROM records) JOIN compared USING (collection_id, tag)
GROUP BY 1, 2, 3 HAVING contribution <> 0
"""

TAG_LOSSES_7D = f"""
WITH {DAILY_TAG_WORDS},
compared AS (
    SELECT collection_id,
           max(snapshot_date) FILTER ({RUN_DATE} - snapshot_date BETWEEN 8 AND 14) AS base_date,
           max(snapshot_date) FILTER ({RUN_DATE} - snapshot_date BETWEEN 1 AND 7) AS end_date
    FROM note_history GROUP BY 1 HAVING base_date IS NOT NULL AND end_date IS NOT NULL
)
SELECT collection_id, tag,
       coalesce(sum(total_words) FILTER (snapshot_date = base_date), 0)::BIGINT AS base_words,
       coalesce(sum(total_words) FILTER (snapshot_date = end_date), 0)::BIGINT AS end_words,
       base_words - end_words AS words_lost,
       count(*) FILTER (snapshot_date = end_date) = 0 AS vanished
FROM daily JOIN compared USING (collection_id) GROUP BY 1, 2 HAVING words_lost > 0
"""

TOP_TAG_GAINS_EVERY_DAY = f"""
WITH {DAILY_TAG_WORDS}, {CALENDAR},
replayed AS (
    SELECT collection_id, c.snapshot_date AS report_date, tag,
           arg_max(d.total_words, d.snapshot_date) - coalesce(
               arg_max(d.total_words, d.snapshot_date)
                   FILTER (d.snapshot_date <= c.snapshot_date - 8), 0
           ) AS gain
    FROM calendar c JOIN daily d USING (collection_id)
    WHERE d.snapshot_date BETWEEN c.snapshot_date - 14 AND c.snapshot_date
    GROUP BY 1, 2, 3 HAVING max(d.snapshot_date) >= c.snapshot_date - 7
)
SELECT collection_id, report_date,
       row_number() OVER (PARTITION BY collection_id, report_date ORDER BY gain DESC, tag)::INT
           AS place,
       tag, gain
FROM replayed QUALIFY place <= 5
"""

TOP_TAGS_WEEKLY_MOVEMENT = f"""
WITH {DAILY_TAG_WORDS},
weeks AS (
    SELECT *, row_number() OVER (PARTITION BY collection_id ORDER BY week_start) AS week_no
    FROM (
        SELECT collection_id, date_trunc('week', snapshot_date)::DATE AS week_start,
               max(snapshot_date) AS snapshot_date
        FROM note_history GROUP BY 1, 2
    )
),
placed AS (
    SELECT *, row_number()
              OVER (PARTITION BY collection_id, week_no ORDER BY total_words DESC, tag)::INT
              AS place
    FROM daily JOIN weeks USING (collection_id, snapshot_date)
)
SELECT this.collection_id, this.week_start, this.place, this.tag, this.total_words,
       earlier.place AS previous_place
FROM placed this
LEFT JOIN placed earlier ON earlier.collection_id = this.collection_id
    AND earlier.tag = this.tag AND earlier.week_no = this.week_no - 1
WHERE this.place <= 10
"""

TYPE_HOURS_MONTH_END = f"""
WITH {CALENDAR},
month_ends AS (
    SELECT * FROM calendar
    QUALIFY snapshot_date = max(snapshot_date)
        OVER (PARTITION BY collection_id, date_trunc('month', snapshot_date))
)
SELECT collection_id, snapshot_date, {TYPE_LABEL} AS note_type, count(*) AS total_pages,
       {hours("sum(word_count)")} AS reading_hours,
       sum(word_count) / nullif(max(total_words), 0) AS word_share
FROM note_history JOIN month_ends USING (collection_id, snapshot_date) GROUP BY 1, 2, 3
"""

READING_HOURS_CALENDAR = f"""
WITH {CALENDAR},
days AS (
    SELECT collection_id,
           unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM calendar GROUP BY 1
)
SELECT days.collection_id, calendar_date, snapshot_date AS source_date,
       total_words / 14280 AS reading_hours,
       avg(total_words / 14280) OVER (
           PARTITION BY days.collection_id ORDER BY calendar_date RANGE INTERVAL 6 DAYS PRECEDING
       ) AS mean_hours_7d
FROM days ASOF JOIN calendar
    ON days.collection_id = calendar.collection_id AND calendar_date >= snapshot_date
"""

READING_HOURS_FORECAST = f"""
WITH {CALENDAR},
points AS (
    SELECT collection_id, snapshot_date - {RUN_DATE} AS x, total_words AS y
    FROM calendar WHERE snapshot_date < {RUN_DATE}
),
lines AS (
    SELECT collection_id, count(*) AS n, n * sum(x * x) - sum(x) * sum(x) AS divisor,
           n * sum(x * y) - sum(x) * sum(y) AS slope,
           (sum(y) * divisor - sum(x) * slope) // n AS intercept
    FROM points GROUP BY 1 HAVING n >= 2
)
SELECT collection_id, {RUN_DATE} + ahead::INT AS forecast_date,
       greatest(intercept + slope * ahead, 0) / divisor / 14280 AS forecast_hours, n AS snapshots
FROM (SELECT *, unnest(range(7)) AS ahead FROM lines)
"""
