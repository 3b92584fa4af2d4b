SELECT clinic_name, year, quarter, count(*) AS appointments, count(*) FILTER (no_show) AS no_shows,
       no_shows / appointments AS no_show_rate
FROM ${appointments_mart}
GROUP BY clinic_name, year, quarter
