SELECT flag, count(outcome) FILTER (absent) AS rows_without,
       count(outcome) FILTER (present) AS rows_with,
       avg(outcome) FILTER (absent) AS rate_without, avg(outcome) FILTER (present) AS rate_with
FROM ${flag_sides}
GROUP BY flag
