"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

QUALITY_VERDICTS = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc, place,
        list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING) AS five
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
), repeats AS (
    SELECT doc, count(DISTINCT place + step) AS n_repeat_words
    FROM (SELECT * FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc, five) > 1),
        range(5) AS steps (step)
    GROUP BY doc
), lines AS (
    SELECT doc, source, md5(body) AS content, line, len(line_words) AS n_words,
        regexp_replace(lower(array_to_string(line_words, ' ')), '[0-9]', '0', 'g') AS normalised
    FROM (
        SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS line_words
        FROM (SELECT doc, source, body, unnest(string_split(body, chr(10))) AS line FROM docs)
    )
    WHERE len(line_words) > 0
), line_counts AS (
    SELECT doc, count(*) - count(DISTINCT line) AS n_dup_lines,
        count(*) FILTER (is_frequent) AS n_removed_lines, sum(n_words) FILTER (is_frequent) AS n_removed_words
    FROM (
        SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normalised)
            > greatest(4, 0.002 * count(DISTINCT content) OVER (PARTITION BY source)) AS is_frequent
        FROM lines
    )
    GROUP BY doc
), measures AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(n_removed_lines, 0) AS n_removed_lines,
        coalesce(n_removed_words, 0)::BIGINT AS n_removed_words
    FROM docs LEFT JOIN repeats USING (doc) LEFT JOIN line_counts USING (doc)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND n_words - n_removed_words >= greatest(10, 0.2::DOUBLE * n_words) AS kept,
    n_removed_lines, n_removed_words
FROM measures
"""
