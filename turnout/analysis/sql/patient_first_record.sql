SELECT *,
       len([flag FOR flag IN [low_income, hypertension, diabetes, substance_use_disorder]
           IF flag = 1])::INT
           AS burden
FROM (
    SELECT patient_id,
           any_value(clinic ORDER BY appointment_id) AS clinic,
           any_value(low_income ORDER BY appointment_id) AS low_income,
           any_value(hypertension ORDER BY appointment_id) AS hypertension,
           any_value(diabetes ORDER BY appointment_id) AS diabetes,
           any_value(substance_use_disorder ORDER BY appointment_id) AS substance_use_disorder,
           any_value(disability ORDER BY appointment_id) AS disability
    FROM appointments_raw
    WHERE NOT isnan(patient_id)
    GROUP BY patient_id
)
