"""DuckDB reference queries for the ``library`` module."""

from notegauge.queries.shared_sql import (
    METRICS_CTES,
    PAGE_NAME,
    RUN_DATE,
    TYPE_LABEL,
    hours,
    one_edit_apart_sql,
)

_LINKS = rf"""{METRICS_CTES},
pages AS (SELECT DISTINCT collection_id, {PAGE_NAME} AS page FROM notes),
links AS (
    SELECT collection_id, file_path, {PAGE_NAME} AS page,
           lower(trim(split_part(split_part(written, '|', 1), '#', 1), ' ')) AS target
    FROM (SELECT *, unnest(regexp_extract_all(body, '\[\[([^\[\]\r\n]*)\]\]', 1)) AS written
          FROM notes)
    WHERE target <> ''
),
edges AS (
    SELECT DISTINCT collection_id, page, target FROM links
    WHERE page <> target AND (collection_id, target) IN (SELECT (collection_id, page) FROM pages)
)"""

READING_HOURS_ROLLUP = f"""
WITH {METRICS_CTES}
SELECT CASE grouping(vault_id, collection_id, note_type)
           WHEN 0 THEN 'type' WHEN 1 THEN 'collection' WHEN 3 THEN 'vault' ELSE 'all' END AS grain,
       vault_id, collection_id, note_type, count(*) AS total_pages,
       sum(word_count)::BIGINT AS total_words, {hours("sum(word_count)")} AS reading_hours
FROM (SELECT * REPLACE ({TYPE_LABEL} AS note_type) FROM metrics)
LEFT JOIN note_folders USING (collection_id)
GROUP BY ROLLUP (vault_id, collection_id, note_type) HAVING count(*) > 0
"""

TAG_TYPE_BREAKDOWN = f"""
WITH {METRICS_CTES}
SELECT collection_id, tag, {TYPE_LABEL} AS note_type, count(*) AS total_pages,
       {hours("sum(word_count)")} AS reading_hours,
       sum(word_count) / sum(sum(word_count)) OVER (PARTITION BY collection_id, tag) AS word_share
FROM (SELECT *, lower(unnest(tags)) AS tag FROM metrics) GROUP BY 1, 2, 3
"""

OWN_VS_HIGHLIGHTS_BY_TAG = f"""
WITH {METRICS_CTES},
sides AS (SELECT *, string_split(rtrim(root_path, '/'), '/')[-1] AS side FROM note_folders)
SELECT vault_id, tag,
       count(*) FILTER (side = 'pages') AS own_notes,
       count(*) FILTER (side <> 'pages') AS highlight_notes,
       coalesce(sum(word_count) FILTER (side = 'pages'), 0)::BIGINT AS own_words,
       coalesce(sum(word_count) FILTER (side <> 'pages'), 0)::BIGINT AS highlight_words,
       own_words / (own_words + highlight_words) AS own_share
FROM note_tags JOIN sides USING (collection_id)
WHERE side IN ('pages', 'raw highlights') GROUP BY 1, 2
"""

TAG_LEADERBOARD_ACROSS_VAULTS = f"""
WITH {METRICS_CTES}
SELECT row_number() OVER (ORDER BY vaults DESC, notes DESC, tag)::INT AS place, * FROM (
    SELECT tag, count(DISTINCT vault_id) AS vaults, count(*) AS notes,
           {hours("sum(word_count)")} AS reading_hours
    FROM note_tags LEFT JOIN note_folders USING (collection_id) GROUP BY 1
) QUALIFY place <= 100
"""

READING_HOURS_BY_SUBFOLDER = f"""
WITH {METRICS_CTES},
roots AS (
    SELECT collection_id,
           rtrim(root_path, '/').replace('%', '%25').replace(' ', '%20').replace('?', '%3F') || '/'
               AS root
    FROM note_folders
),
placed AS (
    SELECT collection_id, word_count,
           if(starts_with(file_path, root), file_path[length(root) + 1:], file_path) AS below,
           trim(regexp_replace(below, '[^/]*$', ''), '/') AS own,
           if(own = '', [], string_split(own, '/')) AS steps
    FROM notes LEFT JOIN roots USING (collection_id)
)
SELECT collection_id, concat('/', array_to_string(steps[:depth], '/')) AS subfolder,
       depth::INT AS depth, count(*) FILTER (depth = len(steps)) AS direct_notes,
       count(*) AS notes, {hours("sum(word_count)")} AS reading_hours
FROM (SELECT *, unnest(range(len(steps) + 1)) AS depth FROM placed) GROUP BY 1, 2, 3
"""

READING_HOURS_BY_AGE = f"""
WITH {METRICS_CTES}
SELECT collection_id,
       CASE WHEN age <= 7 THEN 'week' WHEN age <= 30 THEN 'month' WHEN age <= 90 THEN 'quarter'
            WHEN age <= 365 THEN 'year' ELSE 'older' END AS saved_within,
       count(*) AS notes, {hours("sum(word_count)")} AS reading_hours,
       sum(word_count) / sum(sum(word_count)) OVER (PARTITION BY collection_id) AS word_share
FROM (SELECT *, {RUN_DATE} - modified_at::DATE AS age FROM notes) GROUP BY 1, 2
"""

NOTE_LENGTH_PERCENTILES = f"""
WITH {METRICS_CTES}
SELECT note_type, n AS notes, lengths[1] AS min_words,
       lengths[(n * 50 + 99) // 100] AS p50_words, lengths[(n * 90 + 99) // 100] AS p90_words,
       lengths[(n * 99 + 99) // 100] AS p99_words, lengths[n] AS max_words,
       list_avg(lengths) AS mean_words
FROM (
    SELECT {TYPE_LABEL} AS note_type, count(*) AS n, list(word_count ORDER BY word_count) AS lengths
    FROM summaries GROUP BY 1
)
"""

LONGEST_NOTES_BY_TYPE = f"""
WITH {METRICS_CTES}
SELECT collection_id, {TYPE_LABEL} AS note_type,
       row_number() OVER (
           PARTITION BY collection_id, note_type ORDER BY word_count DESC, file_path
       )::INT AS place,
       file_path, filename, word_count, word_count / 238 AS reading_minutes
FROM summaries QUALIFY place <= 3
"""

NESTED_TAG_ROLLUP = f"""
WITH {METRICS_CTES},
branches AS (
    SELECT collection_id, file_path, word_count, left(tag, cut) AS branch,
           bool_or(cut = length(tag)) AS is_direct
    FROM (SELECT *, unnest(range(1, length(tag) + 1)) AS cut FROM note_tags)
    WHERE substring(tag, cut + 1, 1) IN ('/', '') GROUP BY ALL
)
SELECT collection_id, branch, len(string_split(branch, '/'))::INT AS depth,
       count(*) FILTER (is_direct) AS direct_notes, count(*) AS notes,
       {hours("sum(word_count)")} AS reading_hours
FROM branches GROUP BY 1, 2
"""

TOPIC_CLOSURE_HOURS = f"""
WITH RECURSIVE {METRICS_CTES},
leads AS (SELECT collection_id, {PAGE_NAME} AS topic, tag AS wider FROM note_tags),
reached AS (
    SELECT collection_id, file_path, word_count, tag AS topic FROM note_tags
    UNION
    SELECT collection_id, file_path, word_count, wider
    FROM reached JOIN leads USING (collection_id, topic)
)
SELECT collection_id, topic, direct_notes, count(*) AS notes,
       {hours("sum(word_count)")} AS reading_hours
FROM reached JOIN (
    SELECT collection_id, tag AS topic, count(*) AS direct_notes FROM note_tags GROUP BY ALL
) USING (collection_id, topic)
GROUP BY 1, 2, 3
"""

TAG_COOCCURRENCE = f"""
WITH {METRICS_CTES},
counted AS (SELECT *, count(*) OVER (PARTITION BY collection_id, tag) AS notes FROM note_tags)
SELECT collection_id, a.tag AS tag_a, b.tag AS tag_b, count(*) AS notes_both,
       a.notes AS notes_a, b.notes AS notes_b,
       count(*) / (a.notes + b.notes - count(*)) AS similarity
FROM counted a JOIN counted b USING (collection_id, file_path)
WHERE a.tag < b.tag GROUP BY 1, 2, 3, 5, 6 HAVING count(*) >= 2
"""

FREQUENT_TAG_SETS = f"""
WITH RECURSIVE {METRICS_CTES},
subsets AS (
    SELECT file_path, [tag] AS tag_set FROM note_tags
    UNION ALL
    SELECT file_path, list_append(tag_set, tag) FROM subsets JOIN note_tags USING (file_path)
    WHERE tag > tag_set[-1] AND len(tag_set) < 4
),
tagged AS (SELECT count(DISTINCT file_path) FROM note_tags)
SELECT tag_set, len(tag_set)::INT AS set_size, count(*) AS notes,
       count(*) / (FROM tagged) AS support
FROM subsets WHERE len(tag_set) >= 2
GROUP BY 1 HAVING count(*) >= 3 AND count(*) * 500 >= (FROM tagged)
"""

# All eligible related-note pairs, used to validate the selected recommendations.
RELATED_NOTE_CANDIDATES = f"""
WITH {METRICS_CTES},
sized AS (SELECT *, count(*) OVER (PARTITION BY file_path) AS size FROM note_tags)
SELECT collection_id, a.file_path, b.file_path AS related_path,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b USING (collection_id, tag)
WHERE a.file_path <> b.file_path GROUP BY 1, 2, 3, a.size, b.size HAVING similarity >= 0.5
"""

PAGE_BACKLINKS = f"""
WITH {_LINKS}
SELECT *, in_links + out_links = 0 AS is_orphan FROM (
    SELECT collection_id, page,
           (SELECT count(*) FROM edges e
            WHERE e.collection_id = p.collection_id AND e.target = p.page) AS in_links,
           (SELECT count(*) FROM edges e
            WHERE e.collection_id = p.collection_id AND e.page = p.page) AS out_links
    FROM pages p
)
"""

MISSING_LINK_TARGETS = f"""
WITH {_LINKS}
SELECT links.collection_id, target, count(*) AS mentions, count(DISTINCT file_path) AS linking_notes
FROM links ANTI JOIN pages ON pages.collection_id = links.collection_id AND pages.page = target
GROUP BY ALL
"""

LINK_REPAIR_SUGGESTIONS = f"""
WITH {_LINKS}
SELECT collection_id, target, page, mentions, linking_notes
FROM ({MISSING_LINK_TARGETS}) JOIN pages USING (collection_id)
WHERE least(length(target), length(page)) >= 5 AND {one_edit_apart_sql("target", "page")}
"""


def _rank_iteration(iteration: int) -> str:
    return f"""
rank_{iteration} AS MATERIALIZED (
    SELECT collection_id, page, n, degree,
           0.15 / n + 0.85 * (coalesce(received, 0) + unlinked / n) AS score
    FROM (
        SELECT *, sum(if(degree = 0, score, 0)) OVER (PARTITION BY collection_id) AS unlinked
        FROM rank_{iteration - 1}
    )
    LEFT JOIN (
        SELECT collection_id, target AS page, sum(score / degree) AS received
        FROM rank_{iteration - 1} JOIN edges USING (collection_id, page) GROUP BY 1, 2
    ) USING (collection_id, page)
)"""


PAGE_LINK_RANK = f"""
WITH {_LINKS},
rank_0 AS MATERIALIZED (
    SELECT collection_id, page, count(*) OVER (PARTITION BY collection_id) AS n,
           count(target) AS degree, 1 / n AS score
    FROM pages LEFT JOIN edges USING (collection_id, page) GROUP BY 1, 2
),
{",".join(_rank_iteration(iteration) for iteration in range(1, 21))}
SELECT collection_id, page, score FROM rank_20
"""

PAGE_LINK_COMPONENTS = f"""
WITH RECURSIVE {_LINKS},
neighbours AS (FROM edges UNION SELECT collection_id, target, page FROM edges),
reached AS (
    SELECT collection_id, page, page AS origin FROM pages
    UNION
    SELECT collection_id, target, origin FROM reached JOIN neighbours USING (collection_id, page)
    WHERE origin < target
)
SELECT *, count(*) OVER (PARTITION BY collection_id, component) AS component_pages
FROM (SELECT collection_id, page, min(origin) AS component FROM reached GROUP BY ALL)
"""
