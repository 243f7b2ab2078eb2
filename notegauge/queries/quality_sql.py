"""DuckDB reference queries for the ``quality`` module."""

from notegauge.queries.shared_sql import (
    CALENDAR,
    COLOR,
    IS_HIDDEN,
    LABEL,
    METRICS_CTES,
    RUN_DATE,
    clean_tag_sql,
    hours,
    one_edit_apart_sql,
)

COLLECTION_CATALOG = """
WITH known AS (
    SELECT collection_id FROM note_folders
    UNION SELECT collection_id FROM note_files
    UNION SELECT collection_id FROM note_history
)
SELECT collection_id, vault_id,
       replace(string_split(rtrim(root_path, '/'), '/')[-1], ' ', '_') AS folder_name,
       folder_name || '_metrics' AS history_table,
       (SELECT count(*) FROM note_files f WHERE f.collection_id = known.collection_id)
           AS file_count,
       coalesce(snapshots, 0) AS snapshots, first_snapshot, last_snapshot
FROM known
LEFT JOIN note_folders USING (collection_id)
LEFT JOIN (
    SELECT collection_id, count(DISTINCT snapshot_date) AS snapshots,
           min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot
    FROM note_history GROUP BY ALL
) USING (collection_id)
"""

NOTE_FILE_VALIDATION = f"""
SELECT collection_id,
       CASE WHEN {IS_HIDDEN} THEN 'hidden' WHEN body IS NULL THEN 'unreadable'
            WHEN body = '' THEN 'empty' ELSE 'accepted' END AS status,
       count(*) AS file_count, sum(coalesce(strlen(body), 0))::BIGINT AS total_bytes,
       min(file_path) AS first_path
FROM note_files GROUP BY 1, 2
"""

FILENAME_COLLISIONS = f"""
WITH {METRICS_CTES}
SELECT collection_id, filename, count(*) AS notes, count(DISTINCT body) AS distinct_bodies,
       sum(word_count)::BIGINT AS total_words, min(file_path) AS first_path
FROM notes GROUP BY 1, 2 HAVING count(*) > 1
"""

WORD_COUNT_AUDIT = rf"""
WITH {METRICS_CTES}
SELECT collection_id, count(*) AS notes,
       sum(word_count)::BIGINT AS counted_words, sum(visible)::BIGINT AS visible_words,
       {hours("sum(word_count)")} AS counted_hours, {hours("sum(visible)")} AS visible_hours,
       first(file_path ORDER BY abs(word_count - visible) DESC, file_path) AS worst_path,
       max(abs(word_count - visible))::INT AS worst_error
FROM (SELECT *, len(regexp_extract_all(body, '[^\s\v\pZ]+')) AS visible FROM notes)
GROUP BY collection_id
"""

TAG_LINE_LINT = f"""
WITH {METRICS_CTES},
faults AS (
    SELECT note_no, 'no_tag_line' AS issue, NULL AS line_no
    FROM notes ANTI JOIN tag_lines USING (note_no)
    UNION ALL
    SELECT note_no, 'near_miss', line_no FROM lines
    WHERE regexp_matches(line, '[tT][aA][gG][sS]:') AND NOT contains(line, ' Tags::')
    UNION ALL
    SELECT note_no, 'several_tag_lines', line_no FROM tag_lines
    QUALIFY count(*) OVER (PARTITION BY note_no) > 1
    UNION ALL
    SELECT note_no, 'cut_short', line_no FROM tag_lines
    WHERE contains(substring(line, strpos(line, '::') + 2), '::')
    UNION ALL
    SELECT note_no, 'empty_tag', line_no FROM tag_lines WHERE list_contains(pieces, '')
    UNION ALL
    SELECT note_no, 'no_type', line_no FROM tag_lines WHERE len(named_types) = 0
    UNION ALL
    SELECT note_no, 'conflicting_types', line_no FROM tag_lines
    WHERE list_unique(named_types) > 1 AND list_sort(list_distinct(named_types)) IS DISTINCT FROM
        (SELECT list_sort(list(note_type)) FROM note_types WHERE type_rank IN (3, 5))
)
SELECT collection_id, file_path, issue, count(line_no)::INT AS line_count
FROM faults JOIN notes USING (note_no) GROUP BY ALL
"""

MISSPELT_NOTE_TYPES = rf"""
WITH {METRICS_CTES},
intended AS (
    SELECT lower(regexp_replace(note_type, '[^\pL\pN]', '', 'g')) AS letters,
           arg_min(note_type, type_rank) AS note_type
    FROM note_types WHERE letters <> '' GROUP BY 1
),
spellings AS (
    SELECT DISTINCT file_path, spelling,
           lower(regexp_replace(spelling, '[^\pL\pN]', '', 'g')) AS letters
    FROM (SELECT file_path, unnest(tags) AS spelling FROM metrics)
)
SELECT collection_id, spelling, intended.note_type, count(*) AS notes,
       count(*) FILTER (summaries.note_type IS NULL) AS untyped_notes
FROM spellings JOIN intended USING (letters) JOIN summaries USING (file_path) GROUP BY ALL
"""

TAG_CASE_VARIANTS = f"""
WITH {METRICS_CTES},
spellings AS (
    SELECT collection_id, spelling, lower(spelling) AS tag, count(DISTINCT file_path) AS notes
    FROM (SELECT *, unnest(tags) AS spelling FROM metrics) GROUP BY ALL
)
SELECT * FROM spellings JOIN (
    SELECT collection_id, tag, first(spelling ORDER BY notes DESC, spelling) AS usual_spelling
    FROM spellings GROUP BY ALL HAVING count(*) > 1
) USING (collection_id, tag)
"""

TAG_TYPO_PAIRS = f"""
WITH {METRICS_CTES},
used AS (
    SELECT collection_id, tag, count(*) AS notes FROM note_tags WHERE length(tag) >= 5 GROUP BY ALL
)
SELECT collection_id, a.tag AS tag_a, b.tag AS tag_b, a.notes AS notes_a, b.notes AS notes_b
FROM used a JOIN used b USING (collection_id)
WHERE a.tag < b.tag AND {one_edit_apart_sql("a.tag", "b.tag")}
"""

TAG_PALETTE = f"""
SELECT tag, {LABEL} AS label, {COLOR} AS color,
       count(*) OVER (PARTITION BY {LABEL}) AS tags_with_label
FROM (SELECT DISTINCT lower(unnest(tags)) AS tag FROM note_history) WHERE tag IS NOT NULL
"""

SNAPSHOT_GAPS = f"""
WITH days AS (
    SELECT collection_id,
           unnest(range(min(snapshot_date), {RUN_DATE}, INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM note_history GROUP BY collection_id
),
missing AS (
    SELECT *, snapshot_date
              - row_number() OVER (PARTITION BY collection_id ORDER BY snapshot_date)::INT AS run
    FROM days ANTI JOIN note_history USING (collection_id, snapshot_date)
)
SELECT collection_id, min(snapshot_date) AS gap_start, max(snapshot_date) AS gap_end,
       count(*)::INT AS missing_days, gap_end = {RUN_DATE} - 1 AS is_open
FROM missing GROUP BY collection_id, run
"""

SNAPSHOT_SIZE_ANOMALIES = f"""
WITH {CALENDAR}
SELECT collection_id, today.snapshot_date, today.total_pages,
       median(earlier.total_pages)::DOUBLE AS usual_pages,
       CASE WHEN today.total_pages < 0.75 * usual_pages THEN 'short'
            WHEN today.total_pages > 1.75 * usual_pages THEN 'inflated' END AS verdict
FROM calendar today JOIN calendar earlier USING (collection_id)
WHERE today.date_no - earlier.date_no BETWEEN 1 AND 7
GROUP BY 1, 2, 3 HAVING count(*) >= 3 AND verdict IS NOT NULL
"""

HISTORY_AUDIT = f"""
WITH stored_tags AS (SELECT collection_id, snapshot_date, unnest(tags) AS tag FROM note_history),
findings AS (
    SELECT collection_id, snapshot_date, 'future_date' AS issue FROM note_history
    WHERE snapshot_date > {RUN_DATE}
    UNION ALL
    SELECT collection_id, snapshot_date, 'no_words' FROM note_history WHERE word_count < 1
    UNION ALL
    SELECT collection_id, snapshot_date, 'unlisted_type'
    FROM note_history ANTI JOIN note_types USING (note_type) WHERE note_type IS NOT NULL
    UNION ALL
    SELECT collection_id, snapshot_date, 'null_tag' FROM stored_tags WHERE tag IS NULL
    UNION ALL
    SELECT collection_id, snapshot_date, 'type_among_tags' FROM stored_tags
    WHERE tag IN (SELECT note_type FROM note_types)
    UNION ALL
    SELECT collection_id, snapshot_date, 'unclean_tag' FROM stored_tags
    WHERE {clean_tag_sql("tag")} <> tag
)
SELECT collection_id, issue, count(*) AS occurrences,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM findings GROUP BY ALL
"""

SYNC_HEALTH = """
SELECT collection_id, count(DISTINCT change_id) AS changes,
       count(*) - changes AS repeated_deliveries,
       count(DISTINCT change_id) FILTER (received_at > changed_at + INTERVAL 10 MINUTES)
           AS late_changes,
       count(DISTINCT change_id) FILTER (received_at < changed_at) AS clock_ahead_changes,
       max(date_sub('second', changed_at, received_at)) AS longest_delay_seconds
FROM note_changes GROUP BY collection_id
"""
