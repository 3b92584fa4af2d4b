SELECT flag, count(value) AS patients_known, count(*) FILTER (value = 1) AS patients_with_flag,
       round_even(1000 * patients_with_flag / nullif(patients_known, 0), 0) / 10 AS pct_of_patients
FROM ${flag_names} LEFT JOIN ${patient_flags} USING (flag)
GROUP BY flag
