"""DuckDB SQL equivalents of the ``upkeep`` queries."""

from notegauge.queries.quality_sql import COLLECTION_CATALOG, SNAPSHOT_SIZE_ANOMALIES
from notegauge.queries.shared_sql import (
    CALENDAR,
    METRICS_CTES,
    RUN_DATE,
    SAVED_HISTORY,
    TAG_ENTRIES,
    TYPE_LABEL,
    VERSIONS,
    clean_tag_sql,
    hours,
    metrics_ctes,
)

_PAGE_TOTALS = "count(*) AS total_pages, sum(word_count)::BIGINT AS total_words"
_YEAR_AND_MONTH = "year(snapshot_date)::INT AS snapshot_year, month(snapshot_date)::INT AS snapshot_month"

HISTORY_SNAPSHOT_WRITE = f"""
WITH {METRICS_CTES}, {SAVED_HISTORY}
SELECT collection_id, snapshot_date, {_YEAR_AND_MONTH}, {_PAGE_TOTALS},
       count(note_type) AS typed_pages, {TAG_ENTRIES} AS tag_entries
FROM saved_history GROUP BY 1, 2
"""

HISTORY_SNAPSHOT_APPEND = f"""
WITH {METRICS_CTES}
SELECT collection_id, {_YEAR_AND_MONTH}, count(DISTINCT snapshot_date) AS snapshots, {_PAGE_TOTALS}
FROM (
    SELECT collection_id, snapshot_date, word_count FROM note_history
    UNION ALL
    SELECT collection_id, {RUN_DATE}, word_count FROM metrics
) GROUP BY 1, 2, 3
"""

HISTORY_LAYOUT_MIGRATION = f"""
SELECT snapshot_date, count(DISTINCT collection_id) AS collections, {_PAGE_TOTALS},
       count(*) - count(note_type) AS untyped_pages, count(*) - count(tags) AS null_tag_pages,
       {TAG_ENTRIES} AS tag_entries
FROM note_history GROUP BY 1
"""

FOLDER_HISTORY_IMPORT = f"""
WITH owners AS (
    SELECT vault_id, lower(history_table) AS table_name, min(collection_id) AS collection_id
    FROM ({COLLECTION_CATALOG}) GROUP BY ALL HAVING count(*) = 1
),
older AS (
    SELECT *, date AS snapshot_date,
           CASE WHEN collection_id IS NULL THEN 'unmatched'
                WHEN (collection_id, date)
                     IN (SELECT (collection_id, snapshot_date) FROM note_history)
                THEN 'already_stored' ELSE 'imported' END AS status
    FROM folder_history LEFT JOIN owners USING (vault_id, table_name)
),
merged AS (
    SELECT collection_id, snapshot_date, word_count, note_type, tags FROM note_history
    UNION ALL
    SELECT collection_id, snapshot_date, word_count, type, tags FROM older WHERE status = 'imported'
)
FROM (
    SELECT vault_id, table_name, snapshot_date, collection_id, status, count(*) AS source_pages
    FROM older GROUP BY ALL
) LEFT JOIN (
    SELECT collection_id, snapshot_date, {_PAGE_TOTALS}, count(note_type) AS typed_pages,
           count(*) - count(tags) AS null_tag_pages, {TAG_ENTRIES} AS tag_entries
    FROM merged GROUP BY ALL
) USING (collection_id, snapshot_date)
"""

SHORT_SNAPSHOT_REPAIR = f"""
WITH {CALENDAR},
flagged AS (FROM ({SNAPSHOT_SIZE_ANOMALIES}) WHERE verdict = 'short'),
sound AS (
    SELECT collection_id, snapshot_date AS day
    FROM calendar ANTI JOIN flagged USING (collection_id, snapshot_date)
),
gaps AS (
    SELECT collection_id, snapshot_date, max(day) FILTER (day < snapshot_date) AS source_date,
           min(day) FILTER (day > snapshot_date) AS next_date
    FROM flagged JOIN sound USING (collection_id) GROUP BY ALL
),
names AS (SELECT DISTINCT (collection_id, snapshot_date, filename) AS seen FROM note_history),
lost AS (
    SELECT DISTINCT gaps.collection_id, gaps.snapshot_date, filename, word_count, note_type, tags
    FROM gaps JOIN note_history h
      ON h.collection_id = gaps.collection_id AND h.snapshot_date = source_date
    WHERE (gaps.collection_id, next_date, filename) IN (FROM names)
      AND NOT EXISTS (FROM names WHERE seen = (gaps.collection_id, gaps.snapshot_date, filename))
)
SELECT collection_id, snapshot_date, source_date, next_date,
       count(DISTINCT filename) AS restored_notes,
       total_pages AS pages_before, total_pages + count(filename) AS pages_after,
       total_words AS words_before,
       (total_words + coalesce(sum(word_count), 0))::BIGINT AS words_after
FROM gaps JOIN calendar USING (collection_id, snapshot_date)
LEFT JOIN lost USING (collection_id, snapshot_date)
GROUP BY 1, 2, 3, 4, total_pages, total_words
"""

HISTORY_DUPLICATE_REPAIR = f"""
SELECT collection_id, snapshot_date, sum(copies)::BIGINT AS pages_before, count(*) AS pages_after,
       {hours("sum(word_count * copies)")} AS hours_before,
       {hours("sum(word_count)")} AS hours_after
FROM (SELECT *, count(*) AS copies FROM note_history GROUP BY ALL)
GROUP BY 1, 2 HAVING pages_after < pages_before
"""

HISTORY_TAG_RECLEAN = f"""
SELECT collection_id, old_tag, {clean_tag_sql("old_tag")} AS new_tag, count(*) AS occurrences,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM (SELECT *, unnest(tags) AS old_tag FROM note_history)
WHERE new_tag <> old_tag GROUP BY 1, 2
"""

HISTORY_ADD_NOTE_TYPE = f"""
SELECT collection_id, snapshot_date, {TYPE_LABEL} AS note_type, {_PAGE_TOTALS},
       {TAG_ENTRIES} AS tag_entries
FROM (
    SELECT * REPLACE (
        CASE WHEN note_type IS NULL AND list_contains(tags, '🧪Experiments')
             THEN '🧪Experiments' ELSE note_type END AS note_type,
        list_filter(tags, lambda tag: tag IS DISTINCT FROM '🧪Experiments') AS tags
    ) FROM note_history
) GROUP BY 1, 2, 3
"""

HISTORY_TO_INTERVALS = f"""
WITH {CALENDAR},
counted AS (
    SELECT collection_id, filename, word_count, note_type, tags, snapshot_date, date_no,
           count(*) AS copies
    FROM note_history JOIN calendar USING (collection_id, snapshot_date) GROUP BY ALL
),
marked AS (
    SELECT *, (lag(date_no) OVER version IS DISTINCT FROM date_no - 1
               OR lag(copies) OVER version <> copies) AS starts
    FROM counted
    WINDOW version AS
        (PARTITION BY collection_id, filename, word_count, note_type, tags ORDER BY date_no)
)
SELECT collection_id, filename, word_count, note_type, tags, valid_from,
       max(snapshot_date) AS valid_to, copies
FROM (
    SELECT *, max(snapshot_date) FILTER (starts) OVER
        (PARTITION BY collection_id, filename, word_count, note_type, tags ORDER BY date_no)
        AS valid_from
    FROM marked
) GROUP BY ALL
"""

HISTORY_FROM_INTERVALS = """
SELECT collection_id, snapshot_date, filename, word_count, note_type, tags
FROM (SELECT *, unnest(range(copies)) FROM history_versions)
JOIN (SELECT DISTINCT * FROM history_dates) USING (collection_id)
WHERE snapshot_date BETWEEN valid_from AND valid_to
"""

HISTORY_RETENTION = f"""
WITH {CALENDAR}
SELECT collection_id, snapshot_date, total_pages AS pages_before,
       CASE WHEN snapshot_date >= {RUN_DATE} - 14 OR snapshot_date = max(snapshot_date)
                 OVER (PARTITION BY collection_id, date_trunc('week', snapshot_date))
            THEN total_pages ELSE 0 END AS pages_after,
       total_words
FROM calendar
"""

HISTORY_BACKFILL = f"""
WITH {VERSIONS},
standing AS (
    SELECT * FROM versions
    JOIN (SELECT {RUN_DATE} + unnest(range(1, 8))::INT AS snapshot_date)
        ON modified_at < snapshot_date
    QUALIFY NOT is_delete AND 1 = row_number() OVER (
        PARTITION BY file_path, snapshot_date ORDER BY modified_at DESC, change_id DESC NULLS LAST
    )
),
{metrics_ctes("standing")}
SELECT collection_id, snapshot_date, {TYPE_LABEL} AS note_type, {_PAGE_TOTALS}
FROM metrics GROUP BY 1, 2, 3
"""

NOTE_CHANGES_MERGE = f"""
WITH {VERSIONS}
SELECT file_path, collection_id, modified_at, change_id, strlen(body) AS body_bytes
FROM merged_files
"""

TAG_TOTALS_INCREMENTAL_REFRESH = f"""
WITH {VERSIONS}, {metrics_ctes("merged_files")}
SELECT collection_id, lower(written) AS tag, {_PAGE_TOTALS},
       {hours("sum(word_count)")} AS reading_hours
FROM (SELECT *, unnest(tags) AS written FROM metrics) GROUP BY 1, 2
"""
