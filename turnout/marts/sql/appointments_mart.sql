SELECT appointment_id, no_show, NOT no_show AS is_utilized, sms_sent, lead_time_days,
       same_day_appointment, scheduled_at, appointment_at, clinic_name,
       calendar.* EXCLUDE (full_date),
       patient_id, age, gender,
       low_income, hypertension, diabetes, substance_use_disorder, disability
FROM ${flagged_appointments}
JOIN ${date_spine} AS calendar ON full_date = timezone('UTC', appointment_at)::DATE
WHERE age >= 0 AND full_date >= timezone('UTC', scheduled_at)::DATE
