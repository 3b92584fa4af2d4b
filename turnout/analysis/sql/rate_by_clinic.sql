WITH raw AS (FROM ${raw_with_leads})
SELECT clinic, count(*) AS appointments, count(*) FILTER (missed) AS no_shows,
       round_even(1000 * no_shows / appointments, 0) / 10 AS no_show_rate_pct,
       round_even(1000 * appointments / (SELECT count(clinic) FROM raw), 0) / 10 AS pct_of_total,
       (SELECT round_even(1000 * sum(missed::INT) / count(*), 0) / 10 FROM raw) AS overall_rate_pct
FROM raw
WHERE clinic IS NOT NULL
GROUP BY clinic
