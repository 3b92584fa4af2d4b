SELECT CASE sms_reminder WHEN 0 THEN 'No SMS' WHEN 1 THEN 'SMS sent' ELSE sms_reminder::VARCHAR END
           AS sms,
       count(*) AS appointments, count(*) FILTER (missed) AS no_shows,
       round_even(1000 * no_shows / appointments, 0) / 10 AS no_show_rate_pct,
       round_even(1000 * appointments / sum(appointments) OVER (), 0) / 10 AS pct_of_total
FROM ${raw_with_leads}
WHERE sms_reminder IS NOT NULL
GROUP BY sms_reminder
