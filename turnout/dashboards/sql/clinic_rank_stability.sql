WITH ranked AS (
    SELECT *, (rank() OVER (PARTITION BY year, quarter ORDER BY no_show_rate DESC))::INT AS place
    FROM ${clinic_quarterly_trend}
    WHERE clinic_name IN (SELECT clinic_name FROM ${clinic_ranking})
)
SELECT clinic_name, count(*) AS quarters, min(no_show_rate) AS min_rate,
       max(no_show_rate) AS max_rate,
       avg(no_show_rate) AS mean_rate, stddev_samp(no_show_rate) AS rate_stddev,
       min(place) AS min_rank, max(place) AS max_rank,
       count(*) FILTER (place <= 10) AS quarters_in_top_10
FROM ranked
GROUP BY clinic_name
