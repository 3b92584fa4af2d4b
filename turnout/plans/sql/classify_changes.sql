SELECT load_date,
       CASE WHEN is_deleted THEN 'cancel' WHEN created_at = updated_at THEN 'create'
            ELSE 'update' END AS kind,
       count(*) AS changes, count(DISTINCT appointment_id) AS appointments,
       count(*) FILTER (timezone('UTC', updated_at)::DATE < load_date) AS late_changes
FROM (SELECT DISTINCT * FROM appointment_changes)
GROUP BY ALL
