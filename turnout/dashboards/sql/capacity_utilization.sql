WITH supply AS (
    SELECT clinic AS clinic_name, date_trunc('month', session_date)::DATE AS month_start,
           sum(slots)::BIGINT AS slots
    FROM (SELECT DISTINCT ON (session_id) * FROM clinic_capacity ORDER BY session_id,
        reported_at DESC)
    WHERE clinic IS NOT NULL AND session_date IS NOT NULL AND slots >= 0
    GROUP BY ALL
), demand AS (
    SELECT clinic_name, make_date(year, month, 1) AS month_start, count(*) AS visits,
           count(*) FILTER (NOT no_show) AS kept
    FROM ${appointments_mart}
    WHERE clinic_name IS NOT NULL
    GROUP BY ALL
)
SELECT clinic_name, month_start, district, slots, coalesce(visits, 0) AS booked,
       coalesce(kept, 0) AS attended, booked / nullif(slots, 0) AS booked_rate,
       attended / nullif(slots, 0) AS utilization_rate
FROM supply FULL JOIN demand USING (clinic_name, month_start)
LEFT JOIN clinic_sites ON clinic = clinic_name
