SELECT *, if(age < 0, 'negative', 'over_100') AS kind
FROM appointments_raw
WHERE age NOT BETWEEN 0 AND 100
