WITH standing AS (
    FROM ${upsert_changes} WHERE NOT is_deleted
), touched AS (
    FROM appointments_raw WHERE appointment_id IN (SELECT appointment_id FROM appointment_changes)
    UNION ALL BY NAME
    FROM ${newest_changes}
), affected AS (
    WITH appointments_raw AS (FROM touched)
    SELECT patient_id FROM ${flagged_appointments} WHERE patient_id IS NOT NULL
)
SELECT *, patient_id IN (FROM affected) AS refreshed
FROM (WITH appointments_raw AS (FROM standing) FROM ${patient_summary})
