WITH clinics AS (
    SELECT clinic_name, count(*) AS n, count(*) FILTER (no_show) AS k, k / n AS p,
           1.96::DOUBLE AS z
    FROM ${appointments_mart}
    WHERE NOT same_day_appointment AND no_show IS NOT NULL
    GROUP BY clinic_name
), spans AS (
    SELECT *, (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
           z * sqrt(p * (1 - p) / n + z * z / 4 / n / n) / (1 + z * z / n) AS margin,
           sum(k) OVER () / sum(n) OVER () AS overall_rate
    FROM clinics
)
SELECT clinic_name, n AS appointments, k AS no_shows, p AS no_show_rate, overall_rate,
       if(k = 0, 0, centre - margin) AS rate_low, if(k = n, 1, centre + margin) AS rate_high,
       CASE WHEN rate_low > overall_rate THEN 'above' WHEN rate_high < overall_rate THEN 'below'
            ELSE 'unclear' END AS standing
FROM spans
