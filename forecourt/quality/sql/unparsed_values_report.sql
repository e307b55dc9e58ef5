WITH fields AS (
    FROM price_feed
    UNPIVOT (field_text FOR column_name
             IN (COLUMNS(* EXCLUDE (line_id, received_at, ano_ref, semestre_ref))))
)
SELECT column_name, field_text,
       CASE WHEN marker IS NULL THEN 'malformed' ELSE 'marker' END AS kind, count(*) AS n_lines,
       min(t.received_at) AS first_received, max(t.received_at) AS last_received
FROM fields JOIN typed_lines t USING (line_id) LEFT JOIN markers ON field_text = marker
WHERE marker IS NOT NULL
   OR (column_name = 'valor_de_venda' AND valor_venda IS NULL)
   OR (column_name = 'data_da_coleta' AND data_coleta IS NULL)
GROUP BY ALL
