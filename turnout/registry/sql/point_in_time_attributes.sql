SELECT appointment_id, patient_id, scheduled_at,
       history.* EXCLUDE (patient_no, valid_to, is_current)
FROM ${appointments_mart}
ASOF LEFT JOIN ${patient_history} AS history
    ON patient_id::VARCHAR = patient_no AND scheduled_at >= valid_from
