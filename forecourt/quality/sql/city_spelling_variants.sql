WITH spellings AS (
    SELECT uf, cidade, count(*) AS n_rows
    FROM renamed_rows WHERE uf IS NOT NULL AND cidade IS NOT NULL GROUP BY ALL
)
SELECT *, first_value(cidade) OVER (city ORDER BY n_rows DESC, cidade) AS usual_spelling,
       count(*) OVER city AS n_spellings
FROM spellings
WINDOW city AS (
    PARTITION BY uf, trim(regexp_replace(upper(strip_accents(cidade)), ' +', ' ', 'g'), ' '))
