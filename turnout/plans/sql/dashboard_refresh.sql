WITH extracted AS (
    SELECT DISTINCT * FROM appointments_raw
), merged AS (
    FROM ${upsert_changes} WHERE NOT is_deleted
)
SELECT 'extract' AS snapshot, *
FROM (WITH appointments_raw AS (FROM extracted) FROM ${panel_figures})
UNION ALL
SELECT 'merged', * FROM (WITH appointments_raw AS (FROM merged) FROM ${panel_figures})
