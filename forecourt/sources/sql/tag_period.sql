SELECT archive_id, file_name,
       TRY_CAST(regexp_extract(file_name, '([0-9]{4})-0?([12])\.zip$', 1) AS INT) AS ano_ref,
       TRY_CAST(regexp_extract(file_name, '([0-9]{4})-0?([12])\.zip$', 2) AS INT) AS semestre_ref
FROM price_archives
