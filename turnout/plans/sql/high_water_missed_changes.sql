WITH marks AS (
    SELECT load_date,
           (SELECT max(updated_at) FROM appointment_changes AS earlier
            WHERE earlier.load_date < loads.load_date) AS high_water_mark
    FROM (SELECT DISTINCT load_date FROM appointment_changes) AS loads
)
SELECT DISTINCT change_id, appointment_id, load_date, updated_at, is_deleted, high_water_mark,
       change_id IN (SELECT change_id FROM ${newest_changes}) AS is_current
FROM appointment_changes JOIN marks USING (load_date)
WHERE updated_at <= high_water_mark
