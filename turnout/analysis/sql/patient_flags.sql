SELECT patient_id, flag, value
FROM ${patient_first_record}
    UNPIVOT (value FOR flag IN (low_income, hypertension, diabetes, substance_use_disorder))
