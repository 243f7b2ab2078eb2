"""DuckDB SQL reference queries for the exact values that ``estimates`` approximates."""

from notegauge.queries.shared_sql import TYPE_LABEL

_OCCURRENCES = """(
    SELECT * FROM (SELECT *, lower(unnest(tags)) AS tag FROM note_history) WHERE tag IS NOT NULL
)"""

DISTINCT_NOTES_BY_TAG = f"""
SELECT date_trunc('month', snapshot_date)::DATE AS month_start, tag, count(*) AS occurrences,
       count(DISTINCT (collection_id, filename)) AS notes
FROM {_OCCURRENCES} GROUP BY 1, 2
"""

SORTED_WORD_COUNTS = f"""
SELECT snapshot_date, {TYPE_LABEL} AS note_type, list(word_count ORDER BY word_count) AS word_counts
FROM note_history GROUP BY 1, 2
"""

TAG_OCCURRENCES = f"SELECT tag, count(*) AS occurrences FROM {_OCCURRENCES} GROUP BY 1"

ROLLING_LIBRARY_SIZE = """
SELECT window_end AS snapshot_date, count(*) AS window_rows,
       count(DISTINCT (collection_id, filename)) AS notes,
       list_unique(list_transform(flatten(list(tags)), lambda tag: lower(tag))) AS tags
FROM (SELECT DISTINCT snapshot_date AS window_end FROM note_history)
JOIN note_history ON snapshot_date BETWEEN window_end - 6 AND window_end
GROUP BY 1
"""
