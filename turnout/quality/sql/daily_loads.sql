WITH days AS (
    SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE
        AS load_date
    FROM appointment_changes
)
SELECT load_date, count(change_id) AS row_count, max(updated_at) AS newest
FROM days LEFT JOIN appointment_changes USING (load_date)
GROUP BY ALL
