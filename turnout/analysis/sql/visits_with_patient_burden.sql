SELECT appointments_raw.*, burden, count(*) OVER (PARTITION BY patient_id) AS visits
FROM appointments_raw JOIN ${patient_first_record} USING (patient_id)
