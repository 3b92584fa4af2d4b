SELECT visits, count(DISTINCT patient_id) AS patients,
       round_even(10 * sum(gap_days) / count(gap_days), 0) / 10 AS avg_interval_days
FROM ${consecutive_visits}
GROUP BY visits
