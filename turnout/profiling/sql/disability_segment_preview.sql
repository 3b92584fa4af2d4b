SELECT (row_number() OVER (ORDER BY appointment_id))::INT AS position,
       appointment_id, patient_id, age, gender,
       low_income, hypertension, diabetes, substance_use_disorder, disability, clinic, no_show,
       count(*) OVER () AS segment_rows
FROM appointments_raw
WHERE disability = 2
QUALIFY position <= 20
