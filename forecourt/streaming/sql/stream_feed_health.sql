SELECT received_at::DATE AS received_day, count(*) AS n_lines,
       count(*) FILTER (outcome IN ('bad_price', 'bad_date')) AS n_malformed,
       count(*) FILTER (outcome = 'incomplete') AS n_incomplete,
       count(*) FILTER (outcome = 'clean') AS n_clean,
       count(*) FILTER (outcome = 'clean' AND received_at::DATE - data_coleta > 7) AS n_late,
       (max(received_at::DATE - data_coleta) FILTER (outcome = 'clean'))::INT AS max_delay_days
FROM typed_lines
GROUP BY ALL
