"""DuckDB SQL reference queries for ``daily``."""

from notegauge.queries.shared_sql import (
    DAILY_TAG_WORDS,
    METRICS_CTES,
    RUN_DATE,
    SAVED_HISTORY,
    TYPE_LABEL,
    top_tags_sql,
    daily_tag_words_ctes,
    hours,
)

_REPORTS = f"""{METRICS_CTES},
by_type AS (
    SELECT collection_id, {TYPE_LABEL} AS note_type,
           {hours("sum(word_count)")} AS reading_hours, count(*) AS total_pages
    FROM metrics GROUP BY 1, 2
),
by_tag AS (
    SELECT collection_id, lower(written) AS tag,
           {hours("sum(word_count)")} AS reading_hours, count(*) AS total_pages
    FROM (SELECT *, unnest(tags) AS written FROM metrics) GROUP BY 1, 2
)"""


def _union_reports_sql(history_table: str) -> str:
    return f"""
WITH {_REPORTS}, {SAVED_HISTORY}, {daily_tag_words_ctes(history_table)}
SELECT collection_id, 'type_hours' AS report, note_type AS item, reading_hours AS amount,
       NULL::VARCHAR AS label, NULL::VARCHAR AS color
FROM by_type
UNION ALL
SELECT collection_id, 'type_pages', note_type, total_pages, NULL, NULL FROM by_type
UNION ALL
SELECT collection_id, 'tag_hours', tag, reading_hours, label, color
FROM ({top_tags_sql("by_tag", "reading_hours", 10)})
UNION ALL
SELECT collection_id, 'tag_pages', tag, total_pages, label, color
FROM ({top_tags_sql("by_tag", "total_pages", 10)})
UNION ALL
SELECT collection_id, 'tag_gain', tag, gain, label, color FROM ({top_tags_sql("gains", "gain", 5)})
UNION ALL
SELECT collection_id, 'daily_hours', snapshot_date::VARCHAR, {hours("sum(word_count)")}, NULL, NULL
FROM {history_table} GROUP BY collection_id, snapshot_date
"""


DAILY_STATS_RUN = _union_reports_sql("saved_history")

DAILY_STATS_RUN_NO_SAVE = _union_reports_sql("note_history")

NOTE_METRICS = f"""
WITH {METRICS_CTES}
SELECT collection_id, file_path, filename, word_count, tags, note_type, {RUN_DATE} AS snapshot_date
FROM metrics
"""

NOTE_METRICS_JOINED_BY_NAME = f"""
WITH {METRICS_CTES},
named_lines AS (
    SELECT collection_id, filename, tags, named_types[1] AS note_type
    FROM tag_lines JOIN notes USING (note_no)
)
SELECT collection_id, file_path, filename, word_count, tags, note_type, {RUN_DATE} AS snapshot_date
FROM notes LEFT JOIN named_lines USING (collection_id, filename)
"""

PARSED_TAGS = f"""
WITH {METRICS_CTES}
SELECT *, tag IN (SELECT note_type FROM note_types) AS is_type FROM (
    SELECT collection_id, file_path, line_no::INT AS line_no,
           generate_subscripts(pieces, 1)::INT AS tag_no, unnest(pieces) AS tag
    FROM tag_lines JOIN notes USING (note_no)
)
"""

METRICS_BY_TYPE = f"WITH {_REPORTS} SELECT * FROM by_type"

TYPE_CHART_TOTALS = f"""
WITH {_REPORTS}
SELECT *, printf('Total %s: %.2f', metric, total) AS title FROM (
    SELECT collection_id, 'reading_hours' AS metric, sum(round(reading_hours * 100)) / 100 AS total
    FROM by_type GROUP BY ALL
    UNION ALL
    SELECT collection_id, 'total_pages', sum(total_pages)::DOUBLE FROM by_type GROUP BY ALL
)
"""

METRICS_BY_TAG = f"WITH {_REPORTS} SELECT * FROM by_tag"

TOP_TAGS_BY_READING_HOURS = (
    f"WITH {_REPORTS} {top_tags_sql('by_tag', 'reading_hours', 10)}"
)

TOP_TAGS_BY_PAGES = f"WITH {_REPORTS} {top_tags_sql('by_tag', 'total_pages', 10)}"

RECENT_TAG_RECORDS = f"""
WITH {DAILY_TAG_WORDS} SELECT * FROM records WHERE snapshot_date >= {RUN_DATE} - 14
"""

TAG_WORDS_BY_DAY = f"""
WITH {DAILY_TAG_WORDS} SELECT * FROM daily WHERE snapshot_date >= {RUN_DATE} - 14
"""

TAG_DAILY_DIFF = f"WITH {DAILY_TAG_WORDS} SELECT * FROM diffs"

TAG_GAINS_7D = f"""
WITH {DAILY_TAG_WORDS},
bases AS (
    SELECT collection_id, tag, max(snapshot_date) AS base_date FROM daily
    WHERE {RUN_DATE} - snapshot_date BETWEEN 8 AND 14 GROUP BY ALL
)
SELECT collection_id, tag, base_date, total_words - gain AS base_words,
       last_date, total_words AS last_words, gain
FROM gains JOIN daily USING (collection_id, tag) LEFT JOIN bases USING (collection_id, tag)
WHERE snapshot_date = last_date
"""

TOP_TAG_GAINS_7D = f"WITH {DAILY_TAG_WORDS} {top_tags_sql('gains', 'gain', 5)}"

READING_HOURS_PER_DAY = f"""
SELECT collection_id, snapshot_date, {hours("sum(word_count)")} AS reading_hours
FROM note_history GROUP BY 1, 2
"""
