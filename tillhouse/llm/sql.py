"""DuckDB reference queries for independently validating the results of the corpus jobs."""

from tillhouse.llm.quality_rules import STOP_WORDS

_STOP_WORD_VARIANTS = sorted(
    {form for word in STOP_WORDS for form in (word, word.capitalize())}
)

QUALITY_RULES_SQL = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT *, word = lag(word) OVER onward AS stutters,
        word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward || ' '
            || lead(word, 3) OVER onward || ' ' || lead(word, 4) OVER onward AS content
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT *, count(content) OVER (PARTITION BY doc_id, content) > 1 AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS covered
    FROM repeats
), word_counts AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        count(*) FILTER (covered) AS n_repeat_words, count(*) FILTER (stutters) AS n_stutters,
        count(*) FILTER (list_contains({_STOP_WORD_VARIANTS}, word)) AS n_stop_words
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
), measured AS (
    SELECT *, len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(whole, '\p{{Lu}}')) AS n_upper,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        len([line FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•][\s\v]')]) AS n_bullets,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) AS n_ellipses
    FROM parts JOIN word_counts USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 10, 'words', NULL),
        if(5 * n_repeat_words > n_words, 'repeated_word_share', NULL),
        if(word_chars NOT BETWEEN 2 * n_words AND 12 * n_words, 'mean_word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols_per_word', NULL),
        if(2 * n_upper > word_chars, 'upper_case_share', NULL),
        if(n_words >= 50 AND 50 * n_stop_words < n_words, 'stop_word_share', NULL),
        if(10 * n_stutters > 3 * n_words, 'stutter_share', NULL),
        if(20 * n_dup_lines > 9 * len(lines), 'duplicate_line_share', NULL),
        if(n_words >= 50 AND 10 * n_bullets > 9 * len(lines), 'bullet_line_share', NULL),
        if(n_words >= 50 AND 10 * n_ellipses > 3 * len(lines), 'ellipsis_line_share', NULL)
    ) AS broken_rules FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    broken_rules = '' AS kept, broken_rules
FROM judged
"""

EMBEDDING_COMPONENTS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x != 0 FOR x IN embedding])
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""

REPEATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT *, coalesce(doc_id != keeper, false) AS dropped FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""
