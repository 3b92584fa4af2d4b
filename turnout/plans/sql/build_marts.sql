SELECT 'stage_appointments' AS relation, 'view' AS kind, count(*) AS row_count, 14 AS column_count,
       count(*) AS appointments, count(*) FILTER (no_show) AS no_shows
FROM ${stage_appointments}
UNION ALL
SELECT 'flagged_appointments', 'view', count(*), 18, count(*), count(*) FILTER (no_show)
FROM ${flagged_appointments}
UNION ALL
SELECT 'date_spine', 'table', count(*), 8, NULL, NULL FROM ${date_spine}
UNION ALL
SELECT 'appointments_mart', 'table', count(*), 24, count(*), count(*) FILTER (no_show)
FROM ${appointments_mart}
UNION ALL
SELECT 'patient_summary', 'table', count(*), 15,
       coalesce(sum(total_appointments), 0)::BIGINT, coalesce(sum(no_show_count), 0)::BIGINT
FROM ${patient_summary}
UNION ALL
SELECT 'clinic_summary', 'table', count(*), 7,
       coalesce(sum(total_appointments), 0)::BIGINT, coalesce(sum(no_show_count), 0)::BIGINT
FROM ${clinic_summary}
UNION ALL
SELECT 'no_show_by_lead_time', 'table', count(*), 6,
       coalesce(sum(total_appointments), 0)::BIGINT, coalesce(sum(no_show_count), 0)::BIGINT
FROM ${no_show_by_lead_time}
