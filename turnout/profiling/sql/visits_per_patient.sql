SELECT patient_id, count(*) AS visits FROM appointments_raw WHERE NOT isnan(patient_id) GROUP BY ALL
