SELECT CASE sms_reminder WHEN 0 THEN 'No SMS' WHEN 1 THEN 'SMS sent' ELSE 'Total' END AS sms,
       count(*) AS appointments,
       round_even(1000 * sum(1 - outcome) / count(*), 0) / 10 AS showed_pct,
       round_even(1000 * sum(outcome) / count(*), 0) / 10 AS no_show_pct
FROM ${raw_with_leads}
WHERE lead_micros < 0 AND sms_reminder IN (0, 1) AND outcome IS NOT NULL
GROUP BY ROLLUP (sms_reminder)
HAVING count(*) > 0
