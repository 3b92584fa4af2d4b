WITH judged AS (
    SELECT appointment_id, timezone('UTC', appointment_day)::DATE AS visit_date,
           CASE WHEN scheduled_day IS NULL OR appointment_day IS NULL THEN 'missing_time'
                WHEN visit_date < timezone('UTC', scheduled_day)::DATE THEN 'visit_before_booking'
                WHEN age IS NULL THEN 'missing_age'
                WHEN age < 0 THEN 'negative_age'
                WHEN visit_date NOT BETWEEN '2015-01-01' AND '2030-01-01' THEN 'outside_calendar'
                ELSE 'kept' END AS fate
    FROM appointments_raw
)
SELECT fate, count(appointment_id) AS row_count,
       row_count / (SELECT nullif(count(*), 0) FROM appointments_raw) AS share
FROM unnest(['missing_time', 'visit_before_booking', 'missing_age', 'negative_age',
             'outside_calendar', 'kept']) AS fates(fate)
LEFT JOIN judged USING (fate)
GROUP BY fate
