"""DuckDB reference queries for the ``live`` module's results after all input is processed."""

from notegauge.queries.shared_sql import (
    DAILY_TAG_WORDS,
    IS_HIDDEN,
    TYPE_LABEL,
    VERSIONS,
    WORD_COUNT,
    hours,
    metrics_ctes,
)

_CHANGES = "changes AS (SELECT DISTINCT * FROM note_changes)"
_ACTIVITY = """count(*) FILTER (NOT is_delete) AS saves, count(*) FILTER (is_delete) AS deletes,
       count(DISTINCT file_path) AS files_touched"""

STREAM_NOTE_METRICS = f"""
WITH {_CHANGES}, {metrics_ctes("(FROM changes WHERE NOT is_delete)")}
SELECT change_id, collection_id, changed_at, filename, word_count, tags, note_type FROM metrics
"""

STREAM_CURRENT_NOTES = f"""
SELECT file_path, collection_id, change_id, changed_at, is_delete,
       CASE WHEN NOT is_delete AND body <> '' THEN {WORD_COUNT} END AS word_count
FROM note_changes
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY changed_at DESC, change_id DESC) = 1
"""

STREAM_METRICS_BY_TYPE = f"""
WITH {VERSIONS}, {metrics_ctes("merged_files")}
SELECT collection_id, {TYPE_LABEL} AS note_type, count(*) AS total_pages,
       sum(word_count)::BIGINT AS total_words, {hours("sum(word_count)")} AS reading_hours
FROM metrics GROUP BY 1, 2
"""

STREAM_HOURLY_ACTIVITY = f"""
WITH {_CHANGES}
SELECT collection_id, date_trunc('hour', changed_at) AS hour_start, {_ACTIVITY},
       count(*) FILTER (received_at > changed_at + INTERVAL 10 MINUTES) AS late_changes
FROM changes GROUP BY 1, 2
"""

STREAM_EDITING_SESSIONS = f"""
WITH {_CHANGES},
marked AS (
    SELECT *, changed_at > INTERVAL 30 MINUTES
              + lag(changed_at) OVER (PARTITION BY collection_id ORDER BY changed_at) AS starts
    FROM changes
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY collection_id ORDER BY changed_at)
              AS session_no
    FROM marked
)
SELECT collection_id, min(changed_at) AS session_start, max(changed_at) AS session_end, {_ACTIVITY}
FROM numbered GROUP BY collection_id, session_no
"""

STREAM_WORDS_WRITTEN = f"""
WITH {VERSIONS},
deltas AS (
    SELECT *, size - lag(size, 1, 0)
              OVER (PARTITION BY file_path ORDER BY modified_at, change_id NULLS FIRST) AS delta
    FROM (SELECT *, if(NOT is_delete AND body <> '', {WORD_COUNT}, 0) AS size FROM versions)
    WHERE NOT {IS_HIDDEN}
)
SELECT collection_id, modified_at::DATE AS change_date, count(*) AS change_count,
       sum(greatest(delta, 0))::BIGINT AS words_added,
       sum(greatest(-delta, 0))::BIGINT AS words_removed
FROM deltas WHERE change_id IS NOT NULL GROUP BY 1, 2
"""

STREAM_READING_HOURS_PER_DAY = f"""
SELECT collection_id, snapshot_date, sum(word_count)::BIGINT AS total_words,
       {hours("sum(word_count)")} AS reading_hours
FROM note_history GROUP BY 1, 2
"""

STREAM_TAG_GAINS_7D = f"WITH {DAILY_TAG_WORDS} SELECT * FROM gains"
