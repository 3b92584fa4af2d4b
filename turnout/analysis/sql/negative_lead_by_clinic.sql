SELECT clinic, count(*) AS appointments, count(*) FILTER (lead_micros < 0) AS negative_leads,
       round_even(1000 * negative_leads / appointments, 0) / 10 AS negative_pct,
       avg(negative_pct) OVER () AS mean_negative_pct
FROM ${raw_with_leads}
WHERE clinic IS NOT NULL
GROUP BY clinic
