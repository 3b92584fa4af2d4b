WITH standing AS (FROM ${upsert_changes} WHERE NOT is_deleted)
FROM (WITH appointments_raw AS (FROM standing) FROM ${clinic_summary})
