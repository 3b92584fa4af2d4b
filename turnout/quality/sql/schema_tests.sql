WITH cells AS (
    SELECT 'stage_appointments' AS relation, *
    FROM (SELECT COLUMNS('_id$|clinic_name|sms_sent|no_show')::VARCHAR FROM ${stage_appointments})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'flagged_appointments', *
    FROM (SELECT COLUMNS('_id$|clinic_name|sms_sent|no_show')::VARCHAR FROM ${flagged_appointments})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'appointments_mart', 'appointment_id', appointment_id::VARCHAR
        FROM ${appointments_mart}
    UNION ALL SELECT 'date_spine', 'full_date', full_date::VARCHAR FROM ${date_spine}
    UNION ALL SELECT 'clinic_summary', 'clinic_name', clinic_name FROM ${clinic_summary}
    UNION ALL SELECT 'patient_summary', 'patient_id', patient_id::VARCHAR FROM ${patient_summary}
), counts AS (
    SELECT *, count(*) AS copies FROM cells GROUP BY ALL
), tests AS (
    SELECT *, unnest(['unique', 'not_null']) AS test
    FROM (VALUES ('stage_appointments', 'appointment_id'),
                 ('flagged_appointments', 'appointment_id'),
                 ('appointments_mart', 'appointment_id'), ('date_spine', 'full_date'),
                 ('clinic_summary', 'clinic_name'), ('patient_summary', 'patient_id')
         ) AS keys(relation, column_name)
    UNION ALL
    SELECT relation, unnest(['patient_id', 'clinic_name', 'sms_sent', 'no_show']), 'not_null'
    FROM (VALUES ('stage_appointments'), ('flagged_appointments')) AS views(relation)
)
SELECT relation, column_name, test,
       if(test = 'unique', count(value) FILTER (copies > 1),
          coalesce(max(copies) FILTER (value IS NULL), 0)) AS failures,
       failures = 0 AS passed
FROM tests LEFT JOIN counts USING (relation, column_name)
GROUP BY relation, column_name, test
