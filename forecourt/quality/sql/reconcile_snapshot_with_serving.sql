WITH served AS (SELECT * EXCLUDE (id) FROM served_prices),
sides AS (
    SELECT 'snapshot' AS side, * FROM servable_rows
    UNION ALL SELECT 'served', * FROM served
    UNION ALL SELECT 'both', * FROM (FROM servable_rows INTERSECT ALL FROM served)
)
SELECT uf, date_trunc('month', data_coleta)::DATE AS month_start,
       count(*) FILTER (side = 'snapshot') AS n_snapshot,
       count(*) FILTER (side = 'served') AS n_served,
       count(*) FILTER (side = 'both') AS n_matched,
       n_snapshot - n_matched AS n_only_snapshot, n_served - n_matched AS n_only_served
FROM sides
GROUP BY uf, month_start
