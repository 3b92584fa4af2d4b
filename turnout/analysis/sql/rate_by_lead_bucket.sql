SELECT ['Same-day', '1–7d', '8–14d', '15–30d', '31–60d', '61–90d', '91–180d', '180d+'][bucket_order]
           AS lead_bucket,
       bucket_order, count(*) AS appointments,
       round_even(1000 * sum(outcome) / count(*), 0) / 1000 AS no_show_rate
FROM (
    SELECT outcome,
           1 + len([edge FOR edge IN [0, 7, 14, 30, 60, 90, 180] IF edge < lead_days])::INT
               AS bucket_order
    FROM ${raw_with_leads}
    WHERE outcome IS NOT NULL AND lead_days BETWEEN 0 AND 9999
)
GROUP BY bucket_order
