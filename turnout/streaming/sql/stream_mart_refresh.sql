WITH appointments_raw AS (FROM ${newest_changes} WHERE NOT is_deleted)
SELECT mart.*, updated_at
FROM ${appointments_mart} AS mart JOIN appointments_raw USING (appointment_id)
