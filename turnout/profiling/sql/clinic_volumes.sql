SELECT clinic, count(*) AS appointments, count(outcome) AS outcomes,
       count(*) FILTER (missed) AS no_shows
FROM ${raw_with_leads}
WHERE clinic IS NOT NULL
GROUP BY ALL
