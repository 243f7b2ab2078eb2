"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The queries favour easily verified correctness over performance. They expect the five input
tables to be registered as views and assume the default run date and reading speed.
"""

from notegauge.queries import DEFAULT_RUN_DATE

RUN_DATE = f"DATE '{DEFAULT_RUN_DATE}'"

IS_HIDDEN = "regexp_matches(file_path, '(^|/)[._]')"
WORD_COUNT = "len(string_split(body, ' '))::INT"
TYPE_LABEL = "coalesce(note_type, 'No type')"
PAGE_NAME = r"regexp_replace(lower(filename), '\.md$', '')"
TAG_ENTRIES = "sum(coalesce(len(tags), 0))::BIGINT"
LABEL = (
    "CASE WHEN tag = '' THEN 'Untagged'"
    " WHEN length(tag) > 20 THEN substring(tag, 1, 20) || '...' ELSE tag END"
)
COLOR = f"'#' || substring(md5({LABEL}), 1, 6)"


def hours(word_count: str) -> str:
    """Build SQL for reading hours to two decimals, using integers for exact half-up rounding."""
    return f"((({word_count})::BIGINT * 200 + 14280) // 28560)::DOUBLE / 100"


def clean_tag_sql(tag: str) -> str:
    """Build SQL that strips a tag's markup, surrounding spaces and one trailing dot or comma."""
    return rf"regexp_replace(trim(regexp_replace({tag}, '\[\[|\]\]|#', '', 'g'), ' '), '[.,]$', '')"


def one_edit_apart_sql(a: str, b: str) -> str:
    """Build a SQL predicate for an edit distance of one, assuming the two strings differ."""
    return f"""abs(length({a}) - length({b})) <= 1 AND list_bool_or(list_transform(
    range(1, length({a}) + 2),
    lambda i: left({a}, i - 1) = left({b}, i - 1) AND (
        substring({a}, i + 1) IN (substring({b}, i), substring({b}, i + 1))
        OR substring({a}, i) = substring({b}, i + 1)
    )
))"""


def metrics_ctes(files_table: str) -> str:
    """Build the notes, lines, tag_lines, metrics, summaries and note_tags CTEs for a file table."""
    return rf"""
notes AS MATERIALIZED (
    SELECT *, row_number() OVER () AS note_no, {WORD_COUNT} AS word_count,
           replace(string_split(file_path, '/')[-1], '%20', ' ') AS filename
    FROM {files_table} WHERE body <> '' AND NOT {IS_HIDDEN}
),
lines AS (
    SELECT note_no, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS line_no
    FROM (SELECT note_no, string_split_regex(body, '\r\n|\r|\n') AS all_lines FROM notes)
),
tag_lines AS (
    SELECT * EXCLUDE (types),
           list_filter(types, lambda t: list_contains(pieces, t)) AS named_types,
           list_filter(
               pieces, lambda p, i: list_position(pieces, p) = i AND NOT list_contains(types, p)
           ) AS tags
    FROM (
        SELECT *,
               (SELECT coalesce(list(note_type ORDER BY type_rank), []) FROM note_types) AS types,
               list_transform(
                   string_split_regex(split_part(line, '::', 2), '[\s\v]*,[\s\v]*(?:\[\[|#)'),
                   lambda p: {clean_tag_sql("p")}
               ) AS pieces
        FROM lines WHERE contains(line, ' Tags::')
    )
),
metrics AS (
    SELECT notes.* EXCLUDE (body), tags, named_types[1] AS note_type
    FROM notes LEFT JOIN tag_lines USING (note_no)
),
summaries AS (
    SELECT collection_id, file_path, filename, word_count,
           arg_min(note_type, type_rank) AS note_type
    FROM metrics LEFT JOIN note_types USING (note_type) GROUP BY ALL
),
note_tags AS (
    SELECT DISTINCT collection_id, file_path, filename, word_count, lower(written) AS tag
    FROM (SELECT *, unnest(tags) AS written FROM metrics) WHERE written <> ''
)"""


def daily_tag_words_ctes(history_table: str) -> str:
    """Build the records, daily, diffs and gains CTEs for a history table."""
    return f"""
records AS (
    SELECT collection_id, snapshot_date, filename, word_count, {clean_tag_sql("stored")} AS tag
    FROM (SELECT *, unnest(tags) AS stored FROM {history_table}) WHERE stored IS NOT NULL
),
daily AS (
    SELECT collection_id, snapshot_date, lower(tag) AS tag, sum(word_count)::BIGINT AS total_words
    FROM records GROUP BY 1, 2, 3
),
diffs AS (
    SELECT *, total_words - previous_words AS diff FROM (
        SELECT *, lag(total_words, 1, 0)
                  OVER (PARTITION BY collection_id, tag ORDER BY snapshot_date) AS previous_words
        FROM daily WHERE snapshot_date >= {RUN_DATE} - 14
    ) WHERE snapshot_date >= {RUN_DATE} - 7
),
gains AS (
    SELECT collection_id, tag, max(snapshot_date) AS last_date, sum(diff)::BIGINT AS gain
    FROM diffs GROUP BY ALL
)"""


def top_tags_sql(table: str, metric_col: str, limit: int) -> str:
    """Build a query for each collection's top tags by ``metric_col``, with label and colour."""
    return f"""
SELECT collection_id,
       row_number() OVER (PARTITION BY collection_id ORDER BY {metric_col} DESC, tag)::INT AS place,
       tag, {LABEL} AS label, {metric_col}, {COLOR} AS color
FROM {table} QUALIFY place <= {limit}"""


METRICS_CTES = metrics_ctes("note_files")
DAILY_TAG_WORDS = daily_tag_words_ctes("note_history")

# History with the run date's rows overwritten by the current snapshot. Requires METRICS_CTES.
SAVED_HISTORY = f"""
saved_history AS (
    SELECT collection_id, snapshot_date, filename, word_count, note_type, tags
    FROM note_history WHERE snapshot_date <> {RUN_DATE}
    UNION ALL
    SELECT collection_id, {RUN_DATE}, filename, word_count, note_type, tags FROM metrics
)"""

# All file versions, and the latest version of each file unless that version is a delete.
VERSIONS = """
versions AS (
    SELECT file_path, collection_id, modified_at, NULL::BIGINT AS change_id,
           false AS is_delete, body
    FROM note_files
    UNION
    SELECT file_path, collection_id, changed_at, change_id, is_delete, body FROM note_changes
),
merged_files AS (
    SELECT * FROM versions
    QUALIFY NOT is_delete AND 1 = row_number()
        OVER (PARTITION BY file_path ORDER BY modified_at DESC, change_id DESC NULLS LAST)
)"""

# One row per collection and snapshot date, with totals and the previous snapshot date.
CALENDAR = """
calendar AS (
    SELECT *, lag(snapshot_date) OVER dates AS previous_date, row_number() OVER dates AS date_no
    FROM (
        SELECT collection_id, snapshot_date,
               count(*) AS total_pages, sum(word_count)::BIGINT AS total_words
        FROM note_history GROUP BY ALL
    )
    WINDOW dates AS (PARTITION BY collection_id ORDER BY snapshot_date)
)"""
