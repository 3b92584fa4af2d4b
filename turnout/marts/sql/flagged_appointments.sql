WITH dated AS (
    SELECT *,
           timezone('UTC', appointment_at)::DATE - timezone('UTC', scheduled_at)::DATE
               AS dates_apart,
           split_part(patient_id::VARCHAR, 'e', 1) AS written_id
    FROM ${stage_appointments}
)
SELECT appointment_id,
       if(patient_id = trunc(patient_id), try_cast(patient_id AS BIGINT),
          try_cast(replace(written_id, '.', '') AS BIGINT)) AS patient_id,
       clinic_name, gender, age, age < 0 AS age_invalid,
       low_income, hypertension, diabetes, substance_use_disorder, disability,
       sms_sent, scheduled_at, appointment_at, no_show,
       round((epoch_us(appointment_at) - epoch_us(scheduled_at)) / 864e6) / 100 + 0
           AS lead_time_days,
       dates_apart = 0 AS same_day_appointment,
       dates_apart < 0 AS lead_time_genuinely_negative
FROM dated
