SELECT column_name, value, count(*) AS row_count,
       column_name = 'gender' AND coalesce(value NOT IN ('F', 'M'), true) AS unexpected
FROM (SELECT gender, clinic, disability::VARCHAR AS disability FROM appointments_raw)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
WHERE value IS NOT NULL OR column_name = 'gender'
GROUP BY column_name, value
