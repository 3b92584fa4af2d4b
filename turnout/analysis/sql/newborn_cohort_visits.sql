FROM appointments_raw
WHERE patient_id IN (SELECT patient_id FROM appointments_raw
    WHERE age = 0 AND NOT isnan(patient_id))
