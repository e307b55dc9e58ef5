WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT row_id, unnest(range(1, len(words) - 3)) AS place,
           unnest(list_transform(range(1, len(words) - 3), lambda i: array_to_string(words[i:i + 4], ' '))) AS phrase
    FROM split
), repeats AS (
    SELECT row_id, count(DISTINCT place + step) AS n_covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1), range(5) AS steps(step)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT (base_failed
            OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words
            OR 4 * n_symbols > n_words
            OR n_dup_lines > 1 AND 10 * n_dup_lines > 3 * len(lines)
            OR 2 * len(regexp_extract_all(body, '\p{Lu}{2,}')) > n_words
            OR 2 * len(list_filter(words, lambda word: regexp_matches(word, '\p{L}'))) < n_words) AS kept
FROM split LEFT JOIN repeats USING (row_id)
