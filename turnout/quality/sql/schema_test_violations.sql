WITH tested AS (
    SELECT 'stage_appointments' AS relation, 'appointment_id' AS key_column,
           appointment_id::VARCHAR AS key,
           [patient_id ISNULL, clinic_name ISNULL, sms_sent ISNULL, no_show ISNULL] AS nulls
    FROM ${stage_appointments}
    UNION ALL
    SELECT 'flagged_appointments', 'appointment_id', appointment_id::VARCHAR,
           [patient_id ISNULL, clinic_name ISNULL, sms_sent ISNULL, no_show ISNULL]
    FROM ${flagged_appointments}
    UNION ALL
    SELECT 'appointments_mart', 'appointment_id', appointment_id::VARCHAR, []
    FROM ${appointments_mart}
    UNION ALL SELECT 'date_spine', 'full_date', full_date::VARCHAR, [] FROM ${date_spine}
    UNION ALL SELECT 'clinic_summary', 'clinic_name', clinic_name, [] FROM ${clinic_summary}
    UNION ALL SELECT 'patient_summary', 'patient_id', patient_id::VARCHAR, []
        FROM ${patient_summary}
)
SELECT relation, key_column AS column_name, 'unique' AS test, key, count(*) AS row_count
FROM tested
GROUP BY ALL
HAVING count(key) > 1
UNION ALL
SELECT relation,
       unnest(list_where([key_column, 'patient_id', 'clinic_name', 'sms_sent', 'no_show'],
                         [key ISNULL] || nulls)),
       'not_null', key, 1
FROM tested
