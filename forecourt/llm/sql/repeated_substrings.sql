WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, hex(encode(coalesce(text, ''))) AS digits,
           strlen(coalesce(text, '')) AS n_bytes
    FROM documents
), places AS (
    SELECT row_id, doc_id, unnest(range(n_bytes)) AS place,
           unnest(regexp_extract_all(digits, '..')) AS byte
    FROM texts
), windows AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS ahead
    FROM places
), judged AS (
    SELECT *, coalesce(strlen(ahead) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY ahead), false)
        AS is_repeat
    FROM windows
), covered AS (
    SELECT row_id, place, byte,
           bool_or(is_repeat) OVER (in_text ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS goes,
           bool_or(is_repeat) OVER (in_text ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS last_went
    FROM judged WINDOW in_text AS (PARTITION BY row_id ORDER BY place)
)
SELECT doc_id, n_bytes, count(*) FILTER (goes) AS n_removed,
       count(*) FILTER (goes AND last_went IS NOT true) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT goes), ''))) AS kept_sha256
FROM texts LEFT JOIN covered USING (row_id)
GROUP BY row_id, doc_id, n_bytes
