SELECT clinic, appointments, count(patient_id) AS patients,
       round_even(1000 * sum((low_income = 1)::INT) / count(low_income), 0) / 10 AS low_income_pct,
       round_even(1000 * sum((hypertension = 1)::INT) / count(hypertension), 0) / 10
           AS hypertension_pct,
       round_even(1000 * sum((diabetes = 1)::INT) / count(diabetes), 0) / 10 AS diabetes_pct,
       round_even(1000 * sum((substance_use_disorder = 1)::INT) / count(substance_use_disorder),
           0) / 10
           AS substance_use_disorder_pct
FROM ${clinic_volumes} LEFT JOIN ${patient_first_record} USING (clinic)
GROUP BY clinic, appointments
