WITH fractional AS (
    SELECT appointment_id, patient_id, gender, scheduled_day, appointment_day, age, clinic,
           try_cast(replace(split_part(patient_id::VARCHAR, 'e', 1), '.', '') AS BIGINT)
               AS repaired_id
    FROM appointments_raw
    WHERE isfinite(patient_id) AND patient_id <> floor(patient_id)
)
SELECT fractional.*, coalesce(visits, 0) AS matches
FROM fractional LEFT JOIN ${visits_per_patient} AS stored ON stored.patient_id = repaired_id
