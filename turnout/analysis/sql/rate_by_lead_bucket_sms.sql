WITH ahead AS (
    SELECT sms_reminder, missed,
           len([edge FOR edge IN [1, 3, 7, 14, 30, 60, 90] IF edge < lead_micros / 86400e6])
               AS number
    FROM ${raw_with_leads}
    WHERE lead_micros > 86400e6
)
SELECT ['1–3d', '3–7d', '7–14d', '14–30d', '30–60d', '60–90d', '90d+'][number] AS lead_bucket,
       number::INT AS bucket_order,
       count(*) FILTER (sms_reminder = 0) AS no_sms_appointments,
       count(*) FILTER (sms_reminder = 0 AND missed) AS no_sms_no_shows,
       round_even(1000 * no_sms_no_shows / nullif(no_sms_appointments, 0), 0) / 10
           AS no_sms_rate_pct,
       count(*) FILTER (sms_reminder = 1) AS sms_appointments,
       count(*) FILTER (sms_reminder = 1 AND missed) AS sms_no_shows,
       round_even(1000 * sms_no_shows / nullif(sms_appointments, 0), 0) / 10 AS sms_rate_pct,
       (SELECT round_even(1000 * sum(missed::INT) / count(*), 0) / 10 FROM ahead) AS baseline_pct
FROM generate_series(1, 7) AS buckets(number) LEFT JOIN ahead USING (number)
GROUP BY number
