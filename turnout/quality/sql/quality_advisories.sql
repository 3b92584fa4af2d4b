SELECT *, coalesce(observed > threshold, false) AS fired
FROM (
    SELECT 'repeat_patients' AS advisory, avg((visits > 1)::INT) AS observed,
           0.3::DOUBLE AS threshold
    FROM ${visits_per_patient}
    UNION ALL
    SELECT 'clinic_volume_cv', stddev_samp(appointments) / avg(appointments), 1
        FROM ${clinic_volumes}
    UNION ALL
    SELECT 'disability_not_boolean', max(disability), 1 FROM appointments_raw
    UNION ALL
    SELECT 'reminder_paradox', avg(outcome) FILTER (sms_reminder = 1),
           avg(outcome) FILTER (sms_reminder = 0)
    FROM ${raw_with_leads}
)
