WITH raw AS (FROM ${raw_with_leads}), segments AS (
    SELECT 'negative_lead' AS segment, count(*) AS appointments,
           count(*) FILTER (missed) AS no_shows
    FROM raw WHERE lead_micros < 0
    UNION ALL
    SELECT 'newborn_low_income', count(*), count(*) FILTER (missed)
    FROM raw WHERE age = 0 AND low_income = 1
)
SELECT *, appointments - no_shows AS attended,
       round_even(1000 * no_shows / nullif(appointments, 0), 0) / 10 AS no_show_rate_pct,
       (SELECT round_even(1000 * sum(missed::INT) / count(*), 0) / 10 FROM raw) AS overall_rate_pct
FROM segments
