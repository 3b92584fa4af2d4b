SELECT burden, count(*) AS patients,
       round_even(1000 * patients / sum(patients) OVER (), 0) / 10 AS pct_of_patients
FROM ${patient_first_record}
GROUP BY burden
