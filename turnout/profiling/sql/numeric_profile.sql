WITH observed AS (
    SELECT 'visits_per_patient' AS measure, visits::DOUBLE AS value FROM ${visits_per_patient}
    UNION ALL
    SELECT unnest(['lead_days', 'lead_hours', 'age']),
           unnest([lead_days, lead_micros / 3600e6, age])
    FROM ${raw_with_leads}
)
SELECT measure, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75,
       max(value) AS max_value
FROM unnest(['visits_per_patient', 'lead_days', 'lead_hours', 'age']) AS measures(measure)
LEFT JOIN observed USING (measure)
GROUP BY ALL
