SELECT row_number() OVER (ORDER BY appointment_day NULLS LAST, appointment_id) AS visit_no, *
FROM appointments_raw
WHERE patient_id = (SELECT first(patient_id ORDER BY visits DESC, patient_id)
    FROM ${visits_per_patient})
