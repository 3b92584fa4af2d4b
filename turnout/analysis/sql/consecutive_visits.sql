SELECT patient_id, appointment_id, appointment_day,
       count(*) OVER (PARTITION BY patient_id) AS visits,
       lag(appointment_day) OVER in_order AS previous_day,
       ((epoch_us(appointment_day) - epoch_us(previous_day)) // 86400000000)::INT AS gap_days,
       CASE no_show WHEN 'Yes' THEN 'noshow' WHEN 'No' THEN 'show' END AS outcome,
       lag(outcome) OVER in_order || '_' || outcome AS pattern,
       age::BIGINT - lag(age) OVER in_order AS diff_age,
       low_income::BIGINT - lag(low_income) OVER in_order AS diff_low_income,
       hypertension::BIGINT - lag(hypertension) OVER in_order AS diff_hypertension,
       diabetes::BIGINT - lag(diabetes) OVER in_order AS diff_diabetes,
       substance_use_disorder::BIGINT - lag(substance_use_disorder) OVER in_order
           AS diff_substance_use_disorder,
       disability::BIGINT - lag(disability) OVER in_order AS diff_disability,
       coalesce(diff_low_income <> 0 OR diff_hypertension <> 0 OR diff_diabetes <> 0
                OR diff_substance_use_disorder <> 0 OR diff_disability <> 0, false)
                    AS condition_changed
FROM appointments_raw
WHERE NOT isnan(patient_id) AND appointment_day IS NOT NULL
WINDOW in_order AS (PARTITION BY patient_id ORDER BY appointment_day, appointment_id)
