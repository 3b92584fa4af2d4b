WITH visits AS (
    SELECT DISTINCT appointment_id, patient_id, no_show,
           timezone('UTC', appointment_at)::DATE AS visit_date
    FROM ${appointments_mart}
    WHERE patient_id IS NOT NULL AND no_show IS NOT NULL
), histories AS (
    SELECT patient_id, no_show,
           count(*) FILTER (no_show) OVER (PARTITION BY patient_id ORDER BY visit_date)
               - count(*) FILTER (no_show) OVER (PARTITION BY patient_id, visit_date) AS earlier
    FROM visits
)
SELECT if(patient_id = 999999999, NULL, earlier) AS prior_no_shows, count(*) AS appointments,
       count(*) FILTER (no_show) AS no_shows, no_shows / appointments AS no_show_rate
FROM histories
GROUP BY prior_no_shows
