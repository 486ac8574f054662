"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORDS_EXPR = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_EXPR = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

DUPLICATE_CLASSES = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[first:first + 2], ' ')
        FOR first IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))
    ]) AS shingles
    FROM (SELECT doc_id, {_WORDS_EXPR.format(_LOWERCASE_TEXT_EXPR)} AS words FROM documents)
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reach.doc_id, links.other FROM reach JOIN links ON reach.other = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""

TEXT_MEASURES = rf"""
WITH texts AS (
    SELECT doc_id, text, {_WORDS_EXPR.format("text")} AS words,
        [line FOR line IN string_split(text, chr(10)) IF len({_WORDS_EXPR.format("line")}) > 0] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), runs AS (
    SELECT doc_id, first, words[first:first + 2] AS run FROM texts, unnest(range(1, len(words) - 1)) AS t(first)
), repeats AS (
    SELECT doc_id, count(DISTINCT first + step) AS covered
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(3) AS t(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""
