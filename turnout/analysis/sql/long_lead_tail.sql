SELECT count(*) AS leads_over_one_day, count(*) FILTER (days > 90) AS leads_over_90_days,
       avg((days > 90)::INT) AS tail_share, max(days) AS max_lead_days
FROM (SELECT lead_micros / 86400e6 AS days FROM ${raw_with_leads})
WHERE days > 1
