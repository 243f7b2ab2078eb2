"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

from notegauge.llm.quality import STOP_WORDS
from notegauge.llm.queries import NEIGHBOURS, QUERY_EVERY, URL_RULES

URL_VERDICTS = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

QUALITY_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, lang, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest(list_transform(range(1, len(words) - 6),
                                 lambda k: array_to_string(words[k:k + 7], ' '))) AS content
    FROM texts),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1), range(8) s(step)
    GROUP BY doc_id),
counts AS (
    SELECT doc_id, lang, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           length(array_to_string(lines, '')) AS line_chars,
           line_chars - length(array_to_string(list_distinct(lines), '')) AS dup_line_chars,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(list_filter(words, lambda word, k: word = words[k + 1])) AS n_stutter_words,
           len(list_filter(words, lambda word: lower(word) IN {sum(STOP_WORDS.values(), [])}))
               AS n_stop_words,
           len(list_filter(lines, lambda line: regexp_matches(line, '^[ \t]*[-*•] '))) AS n_bullets,
           len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')))
               AS n_cut_off
    FROM texts LEFT JOIN repeats USING (doc_id)),
judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 20, 'too_short', NULL),
        if(word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words, 'word_length', NULL),
        if(n_repeat_words > 0.3 * n_words, 'repeated_passages', NULL),
        if(n_stutter_words > 0.3 * n_words, 'stutter', NULL),
        if(n_symbols > 0.2 * n_words, 'symbols', NULL),
        if(n_capitals > 0.4 * word_chars, 'shouting', NULL),
        if(n_stop_words < 0.02 * n_words AND n_words >= 50 AND lang IN {list(STOP_WORDS)},
           'few_stop_words', NULL),
        if(n_dup_lines > 0.5 * n_lines, 'repeated_lines', NULL),
        if(dup_line_chars > 0.3 * line_chars, 'repeated_line_text', NULL),
        if(n_bullets > 0.9 * n_lines, 'bullet_lines', NULL),
        if(n_cut_off > 0.3 * n_lines, 'cut_off_lines', NULL)) AS broken_rules
    FROM counts)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       broken_rules = '' AS kept, broken_rules
FROM judged
"""

NEAREST_EMBEDDINGS = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % {QUERY_EVERY} = 0)
QUALIFY rank <= {NEIGHBOURS}
"""
