SELECT clinic_name, count(*) AS appointments, count(*) FILTER (no_show) AS no_shows,
       no_shows / appointments AS no_show_rate,
       (rank() OVER (ORDER BY no_show_rate DESC))::INT AS rate_rank
FROM ${appointments_mart}
WHERE clinic_name IS NOT NULL
GROUP BY clinic_name
HAVING appointments >= 50
