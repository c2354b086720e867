-- The words, symbols and repetitions of every document, and whether those alone disqualify it.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER next_eight AS content
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW next_eight AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER next_eight = 8
),
repeats AS (
    SELECT doc_id, unnest(range(place, place + 8)) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1)
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split
LEFT JOIN (SELECT doc_id, count(DISTINCT covered) AS repeated FROM repeats GROUP BY ALL)
    USING (doc_id)
