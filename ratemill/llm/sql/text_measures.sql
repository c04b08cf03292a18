-- The base measures of each text, and whether they fail it.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(words[:-3]) AS one, unnest(words[2:-2]) AS two, unnest(words[3:]) AS three,
           unnest(range(len(words) - 2)) AS place
    FROM split WHERE len(words) >= 3
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
          FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, one, two, three) > 1))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
       len(words) < 50 OR 100 * coalesce(repeats.n_repeat_words, 0) > 50 * len(words) AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
