SELECT DISTINCT *, NULL::TIMESTAMPTZ AS updated_at, false AS is_deleted
FROM appointments_raw
WHERE appointment_id NOT IN (SELECT appointment_id FROM appointment_changes)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, created_at, load_date) FROM ${newest_changes}
