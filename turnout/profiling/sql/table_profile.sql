WITH numbers AS (
    FROM (
        SELECT COLUMNS(* EXCLUDE (gender, clinic, no_show, scheduled_day, appointment_day))::DOUBLE,
               epoch(scheduled_day) AS scheduled_day, epoch(appointment_day) AS appointment_day
        FROM appointments_raw
    ) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    WHERE NOT isnan(value)
), texts AS (
    SELECT column_name, value, count(*) AS copies
    FROM (SELECT gender, clinic, no_show FROM appointments_raw)
        UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
), figures AS (
    SELECT column_name, count(*) AS filled, avg(value) AS mean,
           stddev_samp(value - centre) AS deviation,
           min(value) AS min_value, quantile_cont(value, [0.25, 0.5, 0.75]) AS quartiles,
           max(value) AS max_value
    FROM (SELECT *, avg(value) OVER (PARTITION BY column_name) AS centre FROM numbers)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT column_name, sum(copies)::BIGINT AS filled, count(*) AS different,
           first(value ORDER BY copies DESC, value) AS top_value, max(copies) AS top_count
    FROM texts GROUP BY ALL
)
SELECT column_name,
       CASE data_type WHEN 'string' THEN 'text' WHEN 'timestamp' THEN 'time' ELSE 'number' END
           AS kind,
       row_count, row_count - coalesce(filled, 0) AS null_count,
       if(kind = 'text', coalesce(different, 0), NULL) AS distinct_count, top_value, top_count,
       mean, if(kind = 'number', deviation, NULL) AS stddev, min_value,
       quartiles[1] AS q25, quartiles[2] AS median, quartiles[3] AS q75, max_value
FROM ${table_shape} LEFT JOIN figures USING (column_name)
