SELECT (row_number() OVER ())::INT AS position, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(split_part(column_type, ' ', 1)) END AS data_type,
       (SELECT count(*) FROM appointments_raw) AS row_count
FROM (DESCRIBE appointments_raw)
