SELECT patient_id, gender, age,
       low_income, hypertension, diabetes, substance_use_disorder, disability,
       count(*) OVER patient AS total_appointments,
       (sum(no_show::INT) OVER patient)::BIGINT AS no_show_count,
       round(1000 * no_show_count / total_appointments) / 10 AS no_show_rate_pct,
       (sum(sms_sent::INT) OVER patient)::BIGINT AS sms_count,
       count(DISTINCT clinic_name) OVER patient AS clinics_visited,
       timezone('UTC', min(appointment_at) OVER patient)::DATE AS first_appointment_at,
       timezone('UTC', appointment_at)::DATE AS last_appointment_at
FROM ${appointments_mart}
WHERE patient_id IS NOT NULL
WINDOW patient AS (PARTITION BY patient_id)
QUALIFY row_number() OVER (patient ORDER BY appointment_at, appointment_id) = total_appointments
