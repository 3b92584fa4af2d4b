SELECT patient_id, visits, avg(gap_days) AS mean_interval_days
    FROM ${consecutive_visits} GROUP BY ALL
