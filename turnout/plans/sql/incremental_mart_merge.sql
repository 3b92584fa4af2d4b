WITH first_run AS (
    FROM appointment_changes WHERE load_date <= DATE '2026-01-15'
), two_runs AS (
    FROM first_run
    UNION ALL
    FROM appointment_changes
    WHERE load_date <= DATE '2026-02-10'
      AND updated_at > (SELECT coalesce(max(updated_at), '-infinity') FROM first_run)
), three_runs AS (
    FROM two_runs
    UNION ALL
    FROM appointment_changes
    WHERE updated_at > (SELECT coalesce(max(updated_at), '-infinity') FROM two_runs)
)
FROM (WITH appointment_changes AS (FROM three_runs) FROM ${stream_mart_refresh})
