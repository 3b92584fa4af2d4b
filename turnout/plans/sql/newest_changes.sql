SELECT DISTINCT ON (appointment_id) *
FROM appointment_changes
ORDER BY appointment_id, updated_at DESC, change_id DESC
