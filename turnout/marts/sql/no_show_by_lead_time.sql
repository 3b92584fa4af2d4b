WITH counts AS (
    SELECT bucket_number || '. ' || bucket AS lead_time_bucket, sms_sent, count(*) AS booked,
           sum(no_show::INT) AS missed, sum(round(100 * lead_time_days)) AS hundredths
    FROM ${scheduled_with_lead_bucket}
    GROUP BY ALL
)
SELECT lead_time_bucket, sms_sent, booked AS total_appointments, missed::BIGINT AS no_show_count,
       round(1000 * missed / booked) / 10 AS no_show_rate_pct,
       round(hundredths / (10 * booked)) / 10 AS avg_lead_time_days
FROM counts
