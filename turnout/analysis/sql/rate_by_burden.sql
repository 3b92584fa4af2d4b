SELECT burden, count(*) AS appointments, count(*) FILTER (no_show = 'Yes') AS no_shows,
       round_even(1000 * no_shows / appointments, 0) / 10 AS no_show_rate_pct
FROM ${visits_with_patient_burden}
GROUP BY burden
