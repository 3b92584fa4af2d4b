SELECT DISTINCT ON (patient_id) patient_id, appointment_id, scheduled_at, gender, age,
       low_income, hypertension, diabetes, substance_use_disorder, disability
FROM ${appointments_mart}
WHERE patient_id IS NOT NULL AND scheduled_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
ORDER BY patient_id, scheduled_at DESC, appointment_id DESC
