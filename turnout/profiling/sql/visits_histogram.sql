SELECT bin::INT AS visits, count(patient_id) AS patients
FROM generate_series(1, 20) AS bins(bin)
LEFT JOIN ${visits_per_patient} AS counted ON least(counted.visits, 20) = bin
GROUP BY bin
