-- Every night's current versions are stacked, with the night's number in place of the appointment
-- id, so that the mart's rules are applied to all of them at once.
WITH nights AS (
    FROM ${nights}
), seen AS (
    FROM nights JOIN appointment_changes ON load_date <= sees
), appointments_raw AS (
    SELECT * REPLACE (night AS appointment_id)
    FROM (
        SELECT DISTINCT ON (night, appointment_id) * FROM seen
        ORDER BY night, appointment_id, updated_at DESC, change_id DESC
    )
    WHERE NOT is_deleted
), fresh AS (
    SELECT night FROM seen GROUP BY night, run_date
    HAVING epoch(run_date) + 30 * 3600 - epoch(max(updated_at)) <= 25 * 3600
), failing AS (
    SELECT appointment_id AS night, count(*) AS failures
    FROM ${flagged_appointments}
    WHERE patient_id IS NULL OR clinic_name IS NULL OR sms_sent IS NULL OR no_show IS NULL
    GROUP BY ALL
), sizes AS (
    SELECT appointment_id AS published, count(*) AS mart_rows,
           count(*) FILTER (no_show) AS no_shows,
           count(DISTINCT patient_id) AS patients, count(DISTINCT [clinic_name]) AS clinics
    FROM ${appointments_mart}
    GROUP BY ALL
), runs AS (
    SELECT run_date, if(night IN (FROM fresh), coalesce(failures, 0), NULL) AS failing_rows, night
    FROM nights LEFT JOIN failing USING (night)
), standing AS (
    SELECT *, max(night) FILTER (failing_rows = 0) OVER (ORDER BY night) AS published FROM runs
)
SELECT run_date,
       CASE WHEN failing_rows = 0 THEN 'published' WHEN failing_rows > 0 THEN 'blocked'
            ELSE 'stale' END AS status,
       failing_rows, coalesce(mart_rows, 0) AS mart_rows, coalesce(no_shows, 0) AS no_shows,
       coalesce(patients, 0) AS patients, coalesce(clinics, 0) AS clinics
FROM standing LEFT JOIN sizes USING (published)
