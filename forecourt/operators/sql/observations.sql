-- The selections on which the SQL of the queries builds.
WITH renamed_rows AS (
    SELECT revenda, cnpj_da_revenda AS cnpj, regiao_sigla AS regiao, estado_sigla AS uf,
           municipio AS cidade, bairro, cep, produto, data_da_coleta AS data_coleta,
           valor_de_venda AS valor_venda, unidade_de_medida AS unidade_medida, bandeira,
           ano_ref, semestre_ref, valor_de_compra
    FROM raw_prices
),
normalised_rows AS (
    SELECT * REPLACE (
        regexp_replace(cnpj, '[^0-9]', '', 'g') AS cnpj,
        CASE WHEN regexp_full_match(data_coleta, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              AND data_coleta NOT LIKE '%/0000'
             THEN try_strptime(data_coleta, '%d/%m/%Y')::DATE END AS data_coleta,
        CASE WHEN NOT isnan(valor_venda) THEN valor_venda END AS valor_venda
    )
    FROM renamed_rows
),
clean_rows AS (
    SELECT * FROM normalised_rows
    WHERE uf IS NOT NULL AND bairro IS NOT NULL AND produto IS NOT NULL
      AND data_coleta IS NOT NULL AND valor_venda IS NOT NULL
),
priced_rows AS (
    SELECT * FROM clean_rows WHERE valor_venda > 0 AND isfinite(valor_venda)
),
serving_rows AS (
    SELECT revenda, cnpj, regiao, uf, cidade, produto, data_coleta,
           TRY_CAST(valor_venda::VARCHAR AS DECIMAL(10, 3)) AS valor_venda, bandeira
    FROM clean_rows
),
servable_rows AS (
    SELECT * FROM serving_rows
    WHERE coalesce(length(cnpj), 0) <= 14 AND coalesce(length(regiao), 0) <= 2
      AND length(uf) <= 2 AND valor_venda IS NOT NULL
),
station_prices AS (
    SELECT * FROM served_prices WHERE valor_venda > 0 AND cnpj <> ''
),
markers AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ]) AS marker
),
unmarked_lines AS (
    SELECT line_id, make_timestamp(epoch_us(received_at)) AS received_at,
           CASE WHEN NOT list_contains(
                    (SELECT list(marker) FROM markers),
                    COLUMNS(* EXCLUDE (line_id, received_at, ano_ref, semestre_ref)))
                THEN COLUMNS(* EXCLUDE (line_id, received_at, ano_ref, semestre_ref)) END AS "\0",
           ano_ref, semestre_ref
    FROM price_feed
),
typed_lines AS (
    SELECT line_id, revenda, regexp_replace(cnpj_da_revenda, '[^0-9]', '', 'g') AS cnpj,
           regiao_sigla AS regiao, estado_sigla AS uf, municipio AS cidade, bairro, cep, produto,
           CASE WHEN regexp_full_match(data_da_coleta, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 AND data_da_coleta NOT LIKE '%/0000'
                THEN try_strptime(data_da_coleta, '%d/%m/%Y')::DATE END AS data_coleta,
           CASE WHEN regexp_full_match(valor_de_venda, '[+-]?[0-9]+(,[0-9]+)?')
                THEN replace(valor_de_venda, ',', '.') END AS price_text,
           price_text::DOUBLE AS valor_venda,
           unidade_de_medida AS unidade_medida, bandeira, ano_ref, semestre_ref,
           CASE WHEN valor_de_venda IS NOT NULL AND price_text IS NULL THEN 'bad_price'
                WHEN data_da_coleta IS NOT NULL AND data_coleta IS NULL THEN 'bad_date'
                WHEN uf IS NULL OR bairro IS NULL OR produto IS NULL OR data_coleta IS NULL
                  OR price_text IS NULL THEN 'incomplete'
                ELSE 'clean' END AS outcome,
           received_at
    FROM unmarked_lines
),
priced_lines AS (
    SELECT * FROM typed_lines WHERE outcome = 'clean' AND valor_venda > 0
),
servable_lines AS (
    SELECT line_id, revenda, cnpj, regiao, uf, cidade, produto, data_coleta,
           TRY_CAST(price_text AS DECIMAL(10, 3)) AS valor_venda, bandeira, received_at
    FROM typed_lines
    WHERE outcome = 'clean' AND coalesce(length(cnpj), 0) <= 14
      AND coalesce(length(regiao), 0) <= 2 AND length(uf) <= 2
      AND abs(TRY_CAST(price_text AS DECIMAL(38, 3))) < 10000000
)
