WITH coded AS (
    SELECT *, [low_income, hypertension, diabetes, substance_use_disorder, sms_reminder] AS flags
    FROM appointment_changes
)
SELECT load_date, count(*) AS row_count,
       count(*) FILTER (
           list_min(flags) < 0 OR list_max(flags) > 1 OR disability NOT BETWEEN 0 AND 4
       ) AS range_failures,
       count(*) FILTER (
           patient_id IS NULL OR clinic IS NULL OR sms_reminder IS NULL OR no_show IS NULL
       ) AS null_failures,
       if(range_failures + null_failures = 0, 'passed', 'blocked') AS status,
       if(status = 'passed', row_count, 0) AS written_rows
FROM coded
GROUP BY load_date
