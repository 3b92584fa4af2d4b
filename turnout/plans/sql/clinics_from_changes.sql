WITH appointments_raw AS (FROM ${newest_changes} WHERE NOT is_deleted)
FROM ${clinic_summary}
