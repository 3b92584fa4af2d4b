SELECT appointment_id, patient_id, clinic AS clinic_name, gender, age,
       low_income, hypertension, diabetes, substance_use_disorder, disability,
       sms_reminder <> 0 AS sms_sent,
       scheduled_day AS scheduled_at,
       appointment_day AS appointment_at,
       CASE lower(no_show) WHEN 'yes' THEN true WHEN 'no' THEN false END AS no_show
FROM appointments_raw
