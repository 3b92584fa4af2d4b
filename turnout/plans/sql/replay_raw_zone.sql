WITH january AS (FROM appointment_changes WHERE load_date <= DATE '2026-01-31')
SELECT '2026-01-31' AS snapshot, *
FROM (WITH appointment_changes AS (FROM january) FROM ${clinics_from_changes})
UNION ALL
SELECT 'latest', * FROM ${clinics_from_changes}
