-- DuckDB's levenshtein counts bytes, so each pair is first respelled in one byte per character.
WITH stations AS (
    SELECT cnpj, uf, cidade, revenda, string_split(upper(revenda), '') AS letters
    FROM served_prices
    WHERE cidade IS NOT NULL AND cnpj <> '' AND revenda <> ''
    QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY data_coleta DESC, id DESC) = 1
),
pairs AS MATERIALIZED (
    SELECT a.cnpj AS cnpj_a, b.cnpj AS cnpj_b, uf, cidade, a.revenda AS revenda_a,
           b.revenda AS revenda_b, a.letters AS first_name, b.letters AS second_name,
           list_distinct(a.letters || b.letters) AS alphabet
    FROM stations a JOIN stations b USING (uf, cidade)
    WHERE a.cnpj < b.cnpj
)
SELECT * EXCLUDE (first_name, second_name, alphabet),
       levenshtein(
           array_to_string([chr(list_position(alphabet, c)) FOR c IN first_name], ''),
           array_to_string([chr(list_position(alphabet, c)) FOR c IN second_name], '')
       )::INT AS n_edits
FROM pairs
WHERE n_edits <= 2
