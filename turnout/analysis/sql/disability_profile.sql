SELECT disability, count(*) AS patients,
       round_even(1000 * patients / sum(patients) OVER (), 0) / 10 AS pct_of_patients,
       round_even(1000 * sum((hypertension = 1)::INT) / count(hypertension), 0) / 10
           AS hypertension_pct,
       round_even(1000 * sum((diabetes = 1)::INT) / count(diabetes), 0) / 10 AS diabetes_pct
FROM ${patient_first_record}
WHERE disability IS NOT NULL
GROUP BY disability
