WITH counts AS (
    SELECT flag, count(*) FILTER (present) AS n1, sum(missed::INT) FILTER (present) AS k1,
           count(*) FILTER (absent) AS n0, sum(missed::INT) FILTER (absent) AS k0
    FROM ${flag_sides}
    WHERE flag NOT IN ('disability', 'sms_reminder')
    GROUP BY flag
)
SELECT flag, round_even(1000 * k1 / n1, 0) / 10 AS with_pct,
       round_even(1000 * k0 / n0, 0) / 10 AS without_pct,
       round_even(1000 * (k1 * n0 - k0 * n1) / (n1 * n0), 0) / 10 + 0 AS diff_pp, n1 AS rows_with
FROM counts
