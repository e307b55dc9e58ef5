WITH RECURSIVE sightings AS (
    SELECT DISTINCT regexp_replace(cnpj_da_revenda, '[^0-9]', '', 'g') AS cnpj, estado_sigla,
           municipio, upper(trim(nome_da_rua, ' ')) AS street, upper(trim(numero_rua, ' ')) AS house
    FROM raw_prices
    WHERE length(cnpj) = 14
),
links AS (
    SELECT a.cnpj, b.cnpj AS other
    FROM sightings a JOIN sightings b USING (estado_sigla, municipio, street, house)
    WHERE street <> '' AND regexp_matches(house, '[0-9]')
),
reached AS (
    SELECT cnpj, cnpj AS other FROM sightings
    UNION
    SELECT r.cnpj, l.other FROM reached r JOIN links l ON l.cnpj = r.other
)
SELECT cnpj, min(other) AS lineage, count(*) AS n_members FROM reached GROUP BY cnpj
