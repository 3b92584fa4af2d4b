SELECT bucket AS lead_time_bucket, count(*) AS appointments, count(*) FILTER (no_show) AS no_shows,
       no_shows / appointments AS no_show_rate
FROM ${scheduled_with_lead_bucket}
GROUP BY bucket
