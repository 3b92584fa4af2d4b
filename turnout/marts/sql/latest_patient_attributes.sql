SELECT patient_id, gender, age,
       low_income, hypertension, diabetes, substance_use_disorder, disability
FROM ${patient_summary}
