SELECT load_date, count(*) AS row_count, count(DISTINCT change_id) AS distinct_changes,
       count(DISTINCT appointment_id) AS distinct_appointments,
       count(*) FILTER (is_deleted) AS deleted_rows,
       min(updated_at) AS min_updated_at, max(updated_at) AS max_updated_at
FROM appointment_changes
GROUP BY ALL
