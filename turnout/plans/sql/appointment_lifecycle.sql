WITH versions AS (
    SELECT DISTINCT * FROM appointment_changes
    UNION ALL BY NAME
    SELECT DISTINCT *, false AS is_deleted
    FROM appointments_raw SEMI JOIN appointment_changes USING (appointment_id)
), steps AS (
    SELECT *, timezone('UTC', appointment_day)::DATE AS visit,
           row_number() OVER in_order AS place,
           lag(timezone('UTC', appointment_day)::DATE) OVER in_order AS visit_before,
           lag(is_deleted, 1, false) OVER in_order AS was_deleted
    FROM versions
    WINDOW in_order AS (PARTITION BY appointment_id ORDER BY updated_at NULLS FIRST, change_id)
)
SELECT appointment_id, count(change_id) AS changes,
       count(*) FILTER (visit <> visit_before) AS reschedules,
       count(*) FILTER (is_deleted AND NOT was_deleted) AS cancellations,
       count(*) FILTER (was_deleted AND NOT is_deleted) AS reinstatements,
       first(updated_at ORDER BY place) FILTER (sms_reminder <> 0) AS reminded_at,
       (first(visit ORDER BY place) FILTER (sms_reminder <> 0)
           - timezone('UTC', reminded_at)::DATE)::INT AS reminder_notice_days,
       last(is_deleted ORDER BY place) AS is_deleted,
       CASE lower(last(no_show ORDER BY place)) WHEN 'yes' THEN true WHEN 'no' THEN false END
           AS no_show
FROM steps
GROUP BY appointment_id
